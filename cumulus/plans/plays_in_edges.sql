-- One player-to-game edge per (player, game).
WITH pg AS (
    SELECT * FROM game_details
    QUALIFY row_number() OVER (PARTITION BY player_id, game_id ORDER BY team_id ASC NULLS LAST, team_abbreviation ASC NULLS LAST, player_name ASC NULLS LAST, start_position ASC NULLS LAST, comment ASC NULLS LAST, min ASC NULLS LAST, fgm ASC NULLS LAST, fga ASC NULLS LAST, fg3m ASC NULLS LAST, fg3a ASC NULLS LAST, ftm ASC NULLS LAST, fta ASC NULLS LAST, oreb ASC NULLS LAST, dreb ASC NULLS LAST, reb ASC NULLS LAST, ast ASC NULLS LAST, stl ASC NULLS LAST, blk ASC NULLS LAST, "TO" ASC NULLS LAST, pf ASC NULLS LAST, pts ASC NULLS LAST, plus_minus ASC NULLS LAST) = 1
)
SELECT CAST(player_id AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
       CAST(game_id AS VARCHAR) AS object_identifier, 'game' AS object_type,
       'plays_in' AS edge_type,
       CAST(json_object('start_position', start_position, 'pts', pts, 'team_id', team_id,
                        'team_abbreviation', team_abbreviation) AS VARCHAR) AS properties
FROM pg
