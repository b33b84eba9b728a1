-- Streaks per team and season: a new one begins where the result changes.
WITH sides AS (
    SELECT home_team_id AS team_id, season, game_date_est, game_id, home_team_wins = 1 AS win
    FROM games WHERE home_team_wins IS NOT NULL AND home_team_id <> visitor_team_id
    UNION ALL
    SELECT visitor_team_id, season, game_date_est, game_id, home_team_wins <> 1
    FROM games WHERE home_team_wins IS NOT NULL AND home_team_id <> visitor_team_id
),
flagged AS (
    SELECT *, CASE WHEN lag(win) OVER w = win THEN 0 ELSE 1 END AS begins
    FROM sides WINDOW w AS (PARTITION BY team_id, season ORDER BY game_date_est, game_id)
),
numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY team_id, season ORDER BY game_date_est, game_id) AS streak FROM flagged
),
streaks AS (SELECT team_id, season, streak, any_value(win) AS win, count(*) AS length FROM numbered GROUP BY ALL)
SELECT team_id, season, coalesce(max(length) FILTER (WHERE win), 0) AS longest_win_streak,
       coalesce(max(length) FILTER (WHERE NOT win), 0) AS longest_loss_streak,
       CASE WHEN arg_max(win, streak) THEN arg_max(length, streak) ELSE 0 END AS current_win_streak,
       CASE WHEN arg_max(win, streak) THEN 0 ELSE arg_max(length, streak) END AS current_loss_streak
FROM streaks GROUP BY team_id, season
