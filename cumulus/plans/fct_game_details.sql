-- Deduplicated box score lines of known games with game attributes.
WITH lines AS (
    SELECT * FROM game_details
    QUALIFY row_number() OVER (PARTITION BY game_id, team_id, player_id
                               ORDER BY pts DESC NULLS LAST, team_abbreviation ASC NULLS LAST, player_name ASC NULLS LAST, start_position ASC NULLS LAST, comment ASC NULLS LAST, min ASC NULLS LAST, fgm ASC NULLS LAST, fga ASC NULLS LAST, fg3m ASC NULLS LAST, fg3a ASC NULLS LAST, ftm ASC NULLS LAST, fta ASC NULLS LAST, oreb ASC NULLS LAST, dreb ASC NULLS LAST, reb ASC NULLS LAST, ast ASC NULLS LAST, stl ASC NULLS LAST, blk ASC NULLS LAST, "TO" ASC NULLS LAST, pf ASC NULLS LAST, plus_minus ASC NULLS LAST) = 1
)
SELECT l.game_id AS dim_game_id, g.game_date_est AS dim_game_date, g.season AS dim_season,
       l.team_id AS dim_team_id, l.player_id AS dim_player_id,
       l.player_name AS dim_player_name, l.start_position AS dim_start_position,
       l.team_id = g.home_team_id AS dim_is_playing_at_home,
       coalesce(contains(l.comment, 'DNP'), false) AS dim_did_not_play,
       coalesce(contains(l.comment, 'DND'), false) AS dim_did_not_dress,
       coalesce(contains(l.comment, 'NWT'), false) AS dim_not_with_team,
       CASE WHEN regexp_full_match(l.min, '\d+(:\d+)?')
            THEN CAST(split_part(l.min, ':', 1) AS DOUBLE)
                 + coalesce(CAST(nullif(split_part(l.min, ':', 2), '') AS DOUBLE), 0) / 60 END AS m_minutes,
       l.fgm AS m_fgm,
       l.fga AS m_fga,
       l.fg3m AS m_fg3m,
       l.fg3a AS m_fg3a,
       l.ftm AS m_ftm,
       l.fta AS m_fta,
       l.oreb AS m_oreb,
       l.dreb AS m_dreb,
       l.reb AS m_reb,
       l.ast AS m_ast,
       l.stl AS m_stl,
       l.blk AS m_blk,
       l."TO" AS m_turnovers,
       l.pf AS m_pf,
       l.pts AS m_pts,
       l.plus_minus AS m_plus_minus
FROM lines l JOIN games g ON l.game_id = g.game_id
