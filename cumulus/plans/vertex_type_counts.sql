-- Vertices per type: games, distinct players, distinct teams.
SELECT 'game' AS type, count(*) AS vertices FROM games
UNION ALL SELECT 'player', count(DISTINCT player_id) FROM game_details
UNION ALL SELECT 'team', count(DISTINCT team_id) FROM teams
