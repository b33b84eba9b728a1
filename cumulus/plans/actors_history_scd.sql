-- Type-2 runs of (quality_class, is_active) through 2020.
WITH yearly AS (
    SELECT actorid, year, avg(rating) AS mean, max(actor) AS name
    FROM actor_films WHERE year <= 2020
    GROUP BY ALL
),
grid AS (
    SELECT actorid, CAST(unnest(range(min(year), 2020 + 1)) AS INTEGER) AS current_year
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
),
flagged AS (
    SELECT *,
           CASE WHEN lag(quality_class) OVER w IS NOT DISTINCT FROM quality_class
                 AND lag(is_active) OVER w IS NOT DISTINCT FROM is_active
                 AND lag(current_year) OVER w IS NOT NULL THEN 0 ELSE 1 END AS changed
    FROM snap
    WINDOW w AS (PARTITION BY actorid ORDER BY current_year)
),
runs AS (
    SELECT *, sum(changed) OVER (PARTITION BY actorid ORDER BY current_year
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM flagged
)
SELECT arg_max(actor, current_year) AS actor, actorid, any_value(quality_class) AS quality_class,
       any_value(is_active) AS is_active, CAST(min(current_year) AS INTEGER) AS start_year,
       CAST(max(current_year) AS INTEGER) AS end_year
FROM runs
GROUP BY actorid, run
