-- Per actor id: span, distinct films, mean rating, best class.
WITH yearly AS (
    SELECT actorid, year, avg(rating) AS mean FROM actor_films WHERE year <= 2021 GROUP BY ALL
),
best AS (
    SELECT actorid,
           CASE max(CASE WHEN mean > 8 THEN 4 WHEN mean > 7 THEN 3 WHEN mean > 6 THEN 2
                         WHEN mean IS NOT NULL THEN 1 END)
               WHEN 4 THEN 'star' WHEN 3 THEN 'good' WHEN 2 THEN 'average' WHEN 1 THEN 'bad' END
               AS best_class
    FROM yearly GROUP BY actorid
),
films AS (
    SELECT actorid, filmid, max(rating) AS rating FROM actor_films GROUP BY ALL
),
per_film AS (
    SELECT actorid, count(*) AS films, avg(rating) AS mean_rating FROM films GROUP BY actorid
),
span AS (
    SELECT actorid, arg_max(actor, (year, actor)) AS actor, min(year) AS first_year,
           max(year) AS last_year, count(DISTINCT year) AS active_years
    FROM actor_films GROUP BY actorid
)
SELECT s.actorid, s.actor, s.first_year, s.last_year, s.active_years, p.films,
       p.mean_rating, b.best_class
FROM span s JOIN per_film p USING (actorid) LEFT JOIN best b USING (actorid)
