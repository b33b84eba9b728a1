-- Every snapshot of the smallest actor id.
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
),
films AS (
    SELECT g.actorid, g.current_year,
           list({'film': a.film, 'votes': a.votes, 'rating': a.rating, 'filmid': a.filmid}
                ORDER BY a.year, a.film, a.votes, a.rating, a.filmid) AS films
    FROM grid g JOIN actor_films a ON a.actorid = g.actorid AND a.year <= g.current_year
    GROUP BY ALL
)
SELECT s.actor, s.actorid, f.films, s.quality_class, s.is_active, s.current_year
FROM snap s JOIN films f USING (actorid, current_year)
WHERE s.actorid = (SELECT min(actorid) FROM actor_films)
