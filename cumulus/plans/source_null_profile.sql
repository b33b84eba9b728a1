-- Rows, NULLs and distinct values of every source column.
SELECT 'actor_films' AS table_name, 'actor' AS column_name, count(*) AS rows, count(*) - count("actor") AS nulls, count(DISTINCT "actor") AS distinct_values FROM actor_films
UNION ALL
SELECT 'actor_films' AS table_name, 'actorid' AS column_name, count(*) AS rows, count(*) - count("actorid") AS nulls, count(DISTINCT "actorid") AS distinct_values FROM actor_films
UNION ALL
SELECT 'actor_films' AS table_name, 'film' AS column_name, count(*) AS rows, count(*) - count("film") AS nulls, count(DISTINCT "film") AS distinct_values FROM actor_films
UNION ALL
SELECT 'actor_films' AS table_name, 'year' AS column_name, count(*) AS rows, count(*) - count("year") AS nulls, count(DISTINCT "year") AS distinct_values FROM actor_films
UNION ALL
SELECT 'actor_films' AS table_name, 'votes' AS column_name, count(*) AS rows, count(*) - count("votes") AS nulls, count(DISTINCT "votes") AS distinct_values FROM actor_films
UNION ALL
SELECT 'actor_films' AS table_name, 'rating' AS column_name, count(*) AS rows, count(*) - count("rating") AS nulls, count(DISTINCT "rating") AS distinct_values FROM actor_films
UNION ALL
SELECT 'actor_films' AS table_name, 'filmid' AS column_name, count(*) AS rows, count(*) - count("filmid") AS nulls, count(DISTINCT "filmid") AS distinct_values FROM actor_films
UNION ALL
SELECT 'games' AS table_name, 'game_id' AS column_name, count(*) AS rows, count(*) - count("game_id") AS nulls, count(DISTINCT "game_id") AS distinct_values FROM games
UNION ALL
SELECT 'games' AS table_name, 'game_date_est' AS column_name, count(*) AS rows, count(*) - count("game_date_est") AS nulls, count(DISTINCT "game_date_est") AS distinct_values FROM games
UNION ALL
SELECT 'games' AS table_name, 'season' AS column_name, count(*) AS rows, count(*) - count("season") AS nulls, count(DISTINCT "season") AS distinct_values FROM games
UNION ALL
SELECT 'games' AS table_name, 'home_team_id' AS column_name, count(*) AS rows, count(*) - count("home_team_id") AS nulls, count(DISTINCT "home_team_id") AS distinct_values FROM games
UNION ALL
SELECT 'games' AS table_name, 'visitor_team_id' AS column_name, count(*) AS rows, count(*) - count("visitor_team_id") AS nulls, count(DISTINCT "visitor_team_id") AS distinct_values FROM games
UNION ALL
SELECT 'games' AS table_name, 'pts_home' AS column_name, count(*) AS rows, count(*) - count("pts_home") AS nulls, count(DISTINCT "pts_home") AS distinct_values FROM games
UNION ALL
SELECT 'games' AS table_name, 'pts_away' AS column_name, count(*) AS rows, count(*) - count("pts_away") AS nulls, count(DISTINCT "pts_away") AS distinct_values FROM games
UNION ALL
SELECT 'games' AS table_name, 'home_team_wins' AS column_name, count(*) AS rows, count(*) - count("home_team_wins") AS nulls, count(DISTINCT "home_team_wins") AS distinct_values FROM games
UNION ALL
SELECT 'game_details' AS table_name, 'game_id' AS column_name, count(*) AS rows, count(*) - count("game_id") AS nulls, count(DISTINCT "game_id") AS distinct_values FROM game_details
UNION ALL
SELECT 'game_details' AS table_name, 'team_id' AS column_name, count(*) AS rows, count(*) - count("team_id") AS nulls, count(DISTINCT "team_id") AS distinct_values FROM game_details
UNION ALL
SELECT 'game_details' AS table_name, 'team_abbreviation' AS column_name, count(*) AS rows, count(*) - count("team_abbreviation") AS nulls, count(DISTINCT "team_abbreviation") AS distinct_values FROM game_details
UNION ALL
SELECT 'game_details' AS table_name, 'player_id' AS column_name, count(*) AS rows, count(*) - count("player_id") AS nulls, count(DISTINCT "player_id") AS distinct_values FROM game_details
UNION ALL
SELECT 'game_details' AS table_name, 'player_name' AS column_name, count(*) AS rows, count(*) - count("player_name") AS nulls, count(DISTINCT "player_name") AS distinct_values FROM game_details
UNION ALL
SELECT 'game_details' AS table_name, 'start_position' AS column_name, count(*) AS rows, count(*) - count("start_position") AS nulls, count(DISTINCT "start_position") AS distinct_values FROM game_details
UNION ALL
SELECT 'game_details' AS table_name, 'comment' AS column_name, count(*) AS rows, count(*) - count("comment") AS nulls, count(DISTINCT "comment") AS distinct_values FROM game_details
UNION ALL
SELECT 'game_details' AS table_name, 'min' AS column_name, count(*) AS rows, count(*) - count("min") AS nulls, count(DISTINCT "min") AS distinct_values FROM game_details
UNION ALL
SELECT 'game_details' AS table_name, 'fgm' AS column_name, count(*) AS rows, count(*) - count("fgm") AS nulls, count(DISTINCT "fgm") AS distinct_values FROM game_details
UNION ALL
SELECT 'game_details' AS table_name, 'fga' AS column_name, count(*) AS rows, count(*) - count("fga") AS nulls, count(DISTINCT "fga") AS distinct_values FROM game_details
UNION ALL
SELECT 'game_details' AS table_name, 'fg3m' AS column_name, count(*) AS rows, count(*) - count("fg3m") AS nulls, count(DISTINCT "fg3m") AS distinct_values FROM game_details
UNION ALL
SELECT 'game_details' AS table_name, 'fg3a' AS column_name, count(*) AS rows, count(*) - count("fg3a") AS nulls, count(DISTINCT "fg3a") AS distinct_values FROM game_details
UNION ALL
SELECT 'game_details' AS table_name, 'ftm' AS column_name, count(*) AS rows, count(*) - count("ftm") AS nulls, count(DISTINCT "ftm") AS distinct_values FROM game_details
UNION ALL
SELECT 'game_details' AS table_name, 'fta' AS column_name, count(*) AS rows, count(*) - count("fta") AS nulls, count(DISTINCT "fta") AS distinct_values FROM game_details
UNION ALL
SELECT 'game_details' AS table_name, 'oreb' AS column_name, count(*) AS rows, count(*) - count("oreb") AS nulls, count(DISTINCT "oreb") AS distinct_values FROM game_details
UNION ALL
SELECT 'game_details' AS table_name, 'dreb' AS column_name, count(*) AS rows, count(*) - count("dreb") AS nulls, count(DISTINCT "dreb") AS distinct_values FROM game_details
UNION ALL
SELECT 'game_details' AS table_name, 'reb' AS column_name, count(*) AS rows, count(*) - count("reb") AS nulls, count(DISTINCT "reb") AS distinct_values FROM game_details
UNION ALL
SELECT 'game_details' AS table_name, 'ast' AS column_name, count(*) AS rows, count(*) - count("ast") AS nulls, count(DISTINCT "ast") AS distinct_values FROM game_details
UNION ALL
SELECT 'game_details' AS table_name, 'stl' AS column_name, count(*) AS rows, count(*) - count("stl") AS nulls, count(DISTINCT "stl") AS distinct_values FROM game_details
UNION ALL
SELECT 'game_details' AS table_name, 'blk' AS column_name, count(*) AS rows, count(*) - count("blk") AS nulls, count(DISTINCT "blk") AS distinct_values FROM game_details
UNION ALL
SELECT 'game_details' AS table_name, 'TO' AS column_name, count(*) AS rows, count(*) - count("TO") AS nulls, count(DISTINCT "TO") AS distinct_values FROM game_details
UNION ALL
SELECT 'game_details' AS table_name, 'pf' AS column_name, count(*) AS rows, count(*) - count("pf") AS nulls, count(DISTINCT "pf") AS distinct_values FROM game_details
UNION ALL
SELECT 'game_details' AS table_name, 'pts' AS column_name, count(*) AS rows, count(*) - count("pts") AS nulls, count(DISTINCT "pts") AS distinct_values FROM game_details
UNION ALL
SELECT 'game_details' AS table_name, 'plus_minus' AS column_name, count(*) AS rows, count(*) - count("plus_minus") AS nulls, count(DISTINCT "plus_minus") AS distinct_values FROM game_details
UNION ALL
SELECT 'teams' AS table_name, 'team_id' AS column_name, count(*) AS rows, count(*) - count("team_id") AS nulls, count(DISTINCT "team_id") AS distinct_values FROM teams
UNION ALL
SELECT 'teams' AS table_name, 'abbreviation' AS column_name, count(*) AS rows, count(*) - count("abbreviation") AS nulls, count(DISTINCT "abbreviation") AS distinct_values FROM teams
UNION ALL
SELECT 'teams' AS table_name, 'nickname' AS column_name, count(*) AS rows, count(*) - count("nickname") AS nulls, count(DISTINCT "nickname") AS distinct_values FROM teams
UNION ALL
SELECT 'teams' AS table_name, 'city' AS column_name, count(*) AS rows, count(*) - count("city") AS nulls, count(DISTINCT "city") AS distinct_values FROM teams
UNION ALL
SELECT 'teams' AS table_name, 'arena' AS column_name, count(*) AS rows, count(*) - count("arena") AS nulls, count(DISTINCT "arena") AS distinct_values FROM teams
UNION ALL
SELECT 'teams' AS table_name, 'yearfounded' AS column_name, count(*) AS rows, count(*) - count("yearfounded") AS nulls, count(DISTINCT "yearfounded") AS distinct_values FROM teams
UNION ALL
SELECT 'devices' AS table_name, 'device_id' AS column_name, count(*) AS rows, count(*) - count("device_id") AS nulls, count(DISTINCT "device_id") AS distinct_values FROM devices
UNION ALL
SELECT 'devices' AS table_name, 'browser_type' AS column_name, count(*) AS rows, count(*) - count("browser_type") AS nulls, count(DISTINCT "browser_type") AS distinct_values FROM devices
UNION ALL
SELECT 'devices' AS table_name, 'browser_version_major' AS column_name, count(*) AS rows, count(*) - count("browser_version_major") AS nulls, count(DISTINCT "browser_version_major") AS distinct_values FROM devices
UNION ALL
SELECT 'devices' AS table_name, 'browser_version_minor' AS column_name, count(*) AS rows, count(*) - count("browser_version_minor") AS nulls, count(DISTINCT "browser_version_minor") AS distinct_values FROM devices
UNION ALL
SELECT 'devices' AS table_name, 'browser_version_patch' AS column_name, count(*) AS rows, count(*) - count("browser_version_patch") AS nulls, count(DISTINCT "browser_version_patch") AS distinct_values FROM devices
UNION ALL
SELECT 'devices' AS table_name, 'device_type' AS column_name, count(*) AS rows, count(*) - count("device_type") AS nulls, count(DISTINCT "device_type") AS distinct_values FROM devices
UNION ALL
SELECT 'devices' AS table_name, 'os_type' AS column_name, count(*) AS rows, count(*) - count("os_type") AS nulls, count(DISTINCT "os_type") AS distinct_values FROM devices
UNION ALL
SELECT 'web_events' AS table_name, 'url' AS column_name, count(*) AS rows, count(*) - count("url") AS nulls, count(DISTINCT "url") AS distinct_values FROM web_events
UNION ALL
SELECT 'web_events' AS table_name, 'referrer' AS column_name, count(*) AS rows, count(*) - count("referrer") AS nulls, count(DISTINCT "referrer") AS distinct_values FROM web_events
UNION ALL
SELECT 'web_events' AS table_name, 'user_id' AS column_name, count(*) AS rows, count(*) - count("user_id") AS nulls, count(DISTINCT "user_id") AS distinct_values FROM web_events
UNION ALL
SELECT 'web_events' AS table_name, 'device_id' AS column_name, count(*) AS rows, count(*) - count("device_id") AS nulls, count(DISTINCT "device_id") AS distinct_values FROM web_events
UNION ALL
SELECT 'web_events' AS table_name, 'host' AS column_name, count(*) AS rows, count(*) - count("host") AS nulls, count(DISTINCT "host") AS distinct_values FROM web_events
UNION ALL
SELECT 'web_events' AS table_name, 'event_time' AS column_name, count(*) AS rows, count(*) - count("event_time") AS nulls, count(DISTINCT "event_time") AS distinct_values FROM web_events
