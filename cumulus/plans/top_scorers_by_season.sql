-- Ten best scorers per season, ties at the cut included.
WITH lines AS (
    SELECT * FROM game_details
    QUALIFY row_number() OVER (PARTITION BY game_id, team_id, player_id
                               ORDER BY pts DESC NULLS LAST, team_abbreviation ASC NULLS LAST, player_name ASC NULLS LAST, start_position ASC NULLS LAST, comment ASC NULLS LAST, min ASC NULLS LAST, fgm ASC NULLS LAST, fga ASC NULLS LAST, fg3m ASC NULLS LAST, fg3a ASC NULLS LAST, ftm ASC NULLS LAST, fta ASC NULLS LAST, oreb ASC NULLS LAST, dreb ASC NULLS LAST, reb ASC NULLS LAST, ast ASC NULLS LAST, stl ASC NULLS LAST, blk ASC NULLS LAST, "TO" ASC NULLS LAST, pf ASC NULLS LAST, plus_minus ASC NULLS LAST) = 1
),
scored AS (SELECT l.*, g.season FROM lines l JOIN games g ON l.game_id = g.game_id),
totals AS (
    SELECT season, player_id, max(player_name) AS player_name, sum(pts) AS total_points
    FROM scored GROUP BY ALL HAVING sum(pts) IS NOT NULL
),
ranked AS (
    SELECT t.*, 1 + (SELECT count(*) FROM totals o
                     WHERE o.season = t.season AND o.total_points > t.total_points) AS rank
    FROM totals t
)
SELECT season, player_id, player_name, CAST(total_points AS BIGINT) AS total_points,
       CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 10
