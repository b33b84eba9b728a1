-- Lines whose game is NULL or unknown, per key.
SELECT d.game_id, d.team_id, d.player_id, count(*) AS lines
FROM game_details d
WHERE NOT EXISTS (SELECT 1 FROM games g WHERE g.game_id = d.game_id)
GROUP BY ALL
