-- Actors per (year, previous class, class).
WITH yearly AS (
    SELECT actorid, year, avg(rating) AS mean, max(actor) AS name
    FROM actor_films WHERE year <= 2021
    GROUP BY ALL
),
grid AS (
    SELECT actorid, CAST(unnest(range(min(year), 2021 + 1)) AS INTEGER) AS current_year
    FROM yearly GROUP BY actorid
),
state AS (
    SELECT g.actorid, g.current_year,
           arg_max(y.mean, y.year) FILTER (WHERE y.mean IS NOT NULL) AS mean,
           arg_max(y.name, y.year) AS actor,
           bool_or(y.year = g.current_year) AS is_active
    FROM grid g JOIN yearly y ON y.actorid = g.actorid AND y.year <= g.current_year
    GROUP BY ALL
),
snap AS (
    SELECT actor, actorid,
           CASE WHEN mean > 8 THEN 'star' WHEN mean > 7 THEN 'good'
                WHEN mean > 6 THEN 'average' WHEN mean IS NOT NULL THEN 'bad' END
               AS quality_class,
           is_active, current_year
    FROM state
)
SELECT b.current_year AS year, a.quality_class AS from_class, b.quality_class AS to_class,
       count(*) AS actors
FROM snap a JOIN snap b ON a.actorid = b.actorid AND b.current_year = a.current_year + 1
GROUP BY ALL
