-- Per player and season: games, played, absent and points.
WITH lines AS (
    SELECT * FROM game_details
    QUALIFY row_number() OVER (PARTITION BY game_id, team_id, player_id
                               ORDER BY pts DESC NULLS LAST, team_abbreviation ASC NULLS LAST, player_name ASC NULLS LAST, start_position ASC NULLS LAST, comment ASC NULLS LAST, min ASC NULLS LAST, fgm ASC NULLS LAST, fga ASC NULLS LAST, fg3m ASC NULLS LAST, fg3a ASC NULLS LAST, ftm ASC NULLS LAST, fta ASC NULLS LAST, oreb ASC NULLS LAST, dreb ASC NULLS LAST, reb ASC NULLS LAST, ast ASC NULLS LAST, stl ASC NULLS LAST, blk ASC NULLS LAST, "TO" ASC NULLS LAST, pf ASC NULLS LAST, plus_minus ASC NULLS LAST) = 1
),
scored AS (SELECT l.*, g.season FROM lines l JOIN games g ON l.game_id = g.game_id),
agg AS (
    SELECT player_id, season, max(player_name) AS player_name, count(*) AS games,
           count(*) FILTER (WHERE min IS NOT NULL
                              AND NOT coalesce(contains(comment, 'DNP'), false)
                              AND NOT coalesce(contains(comment, 'DND'), false)
                              AND NOT coalesce(contains(comment, 'NWT'), false)) AS played,
           sum(pts) AS total_points
    FROM scored GROUP BY ALL
)
SELECT player_id, season, player_name, games, played, games - played AS absent,
       CAST(total_points AS BIGINT) AS total_points,
       CASE WHEN played > 0 THEN total_points / played END AS points_per_game
FROM agg
