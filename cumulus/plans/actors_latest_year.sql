-- Newest snapshot year: the newest credit year.
SELECT CAST(max(year) AS INTEGER) AS latest_year FROM actor_films
