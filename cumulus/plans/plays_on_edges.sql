-- One player-to-team edge per (player, team) with distinct games.
SELECT CAST(player_id AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
       CAST(team_id AS VARCHAR) AS object_identifier, 'team' AS object_type,
       'plays_on' AS edge_type,
       CAST(json_object('num_games', count(DISTINCT game_id)) AS VARCHAR) AS properties
FROM game_details
GROUP BY player_id, team_id
