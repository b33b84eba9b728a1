-- Opponent edges in both directions with games and points.
WITH per_team AS (
    SELECT player_id, game_id, team_id, max(pts) AS pts
    FROM game_details
    GROUP BY player_id, game_id, team_id
), pg AS (
    SELECT * FROM per_team
    QUALIFY row_number() OVER (PARTITION BY player_id, game_id ORDER BY team_id ASC NULLS LAST) = 1
)
SELECT CAST(a.player_id AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
       CAST(b.player_id AS VARCHAR) AS object_identifier, 'player' AS object_type,
       'plays_against' AS edge_type,
       CAST(json_object('num_games', count(*), 'subject_points', sum(a.pts),
                        'object_points', sum(b.pts)) AS VARCHAR) AS properties
FROM pg a JOIN pg b
  ON a.game_id = b.game_id AND a.player_id <> b.player_id AND a.team_id <> b.team_id
GROUP BY a.player_id, b.player_id
