-- One box score line per (game, team, player), greatest points first.
WITH lines AS (
    SELECT * FROM game_details
    QUALIFY row_number() OVER (PARTITION BY game_id, team_id, player_id
                               ORDER BY pts DESC NULLS LAST, team_abbreviation ASC NULLS LAST, player_name ASC NULLS LAST, start_position ASC NULLS LAST, comment ASC NULLS LAST, min ASC NULLS LAST, fgm ASC NULLS LAST, fga ASC NULLS LAST, fg3m ASC NULLS LAST, fg3a ASC NULLS LAST, ftm ASC NULLS LAST, fta ASC NULLS LAST, oreb ASC NULLS LAST, dreb ASC NULLS LAST, reb ASC NULLS LAST, ast ASC NULLS LAST, stl ASC NULLS LAST, blk ASC NULLS LAST, "TO" ASC NULLS LAST, pf ASC NULLS LAST, plus_minus ASC NULLS LAST) = 1
)
SELECT * FROM lines
