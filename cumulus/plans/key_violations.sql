-- Repeated or partly NULL declared keys of the sources.
SELECT 'teams' AS table_name, coalesce(CAST(team_id AS VARCHAR), 'NULL') AS key_text, count(*) AS rows,
       CASE WHEN team_id IS NULL THEN 'null' ELSE 'repeated' END AS reason
FROM teams
GROUP BY team_id
HAVING count(*) > 1 OR team_id IS NULL
UNION ALL
SELECT 'games' AS table_name, coalesce(CAST(game_id AS VARCHAR), 'NULL') AS key_text, count(*) AS rows,
       CASE WHEN game_id IS NULL THEN 'null' ELSE 'repeated' END AS reason
FROM games
GROUP BY game_id
HAVING count(*) > 1 OR game_id IS NULL
UNION ALL
SELECT 'game_details' AS table_name, coalesce(CAST(game_id AS VARCHAR), 'NULL') || '|' || coalesce(CAST(team_id AS VARCHAR), 'NULL') || '|' || coalesce(CAST(player_id AS VARCHAR), 'NULL') AS key_text, count(*) AS rows,
       CASE WHEN game_id IS NULL OR team_id IS NULL OR player_id IS NULL THEN 'null' ELSE 'repeated' END AS reason
FROM game_details
GROUP BY game_id, team_id, player_id
HAVING count(*) > 1 OR game_id IS NULL OR team_id IS NULL OR player_id IS NULL
UNION ALL
SELECT 'actor_films' AS table_name, coalesce(CAST(actorid AS VARCHAR), 'NULL') || '|' || coalesce(CAST(filmid AS VARCHAR), 'NULL') AS key_text, count(*) AS rows,
       CASE WHEN actorid IS NULL OR filmid IS NULL THEN 'null' ELSE 'repeated' END AS reason
FROM actor_films
GROUP BY actorid, filmid
HAVING count(*) > 1 OR actorid IS NULL OR filmid IS NULL
UNION ALL
SELECT 'devices' AS table_name, coalesce(CAST(device_id AS VARCHAR), 'NULL') || '|' || coalesce(CAST(browser_type AS VARCHAR), 'NULL') AS key_text, count(*) AS rows,
       CASE WHEN device_id IS NULL OR browser_type IS NULL THEN 'null' ELSE 'repeated' END AS reason
FROM devices
GROUP BY device_id, browser_type
HAVING count(*) > 1 OR device_id IS NULL OR browser_type IS NULL
