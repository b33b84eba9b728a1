-- plays_in edges whose game or player vertex is missing.
WITH e AS (SELECT DISTINCT player_id, game_id FROM game_details),
gv AS (SELECT DISTINCT game_id FROM games),
pv AS (SELECT DISTINCT player_id FROM game_details)
SELECT CAST(e.player_id AS VARCHAR) AS subject_identifier,
       CAST(e.game_id AS VARCHAR) AS object_identifier,
       CASE WHEN gv.game_id IS NULL AND pv.player_id IS NULL THEN 'both'
            WHEN gv.game_id IS NULL THEN 'object' ELSE 'subject' END AS missing
FROM e LEFT JOIN gv ON gv.game_id = e.game_id LEFT JOIN pv ON pv.player_id = e.player_id
WHERE gv.game_id IS NULL OR pv.player_id IS NULL
