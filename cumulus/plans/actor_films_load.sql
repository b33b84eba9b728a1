-- Credits with ids and year, rating within 0-10 and votes not negative.
SELECT * FROM actor_films
WHERE actorid IS NOT NULL AND filmid IS NOT NULL AND year IS NOT NULL
  AND (rating IS NULL OR rating BETWEEN 0 AND 10) AND (votes IS NULL OR votes >= 0)
