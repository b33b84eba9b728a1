-- Wins and losses per team and season, home and away.
WITH sides AS (
    SELECT home_team_id AS team_id, season, true AS home, home_team_wins = 1 AS win
    FROM games WHERE home_team_wins IS NOT NULL
    UNION ALL
    SELECT visitor_team_id, season, false, home_team_wins <> 1
    FROM games WHERE home_team_wins IS NOT NULL
)
SELECT team_id, season, count(*) AS games, count(*) FILTER (WHERE win) AS wins,
       count(*) FILTER (WHERE NOT win) AS losses,
       count(*) FILTER (WHERE win AND home) AS home_wins,
       count(*) FILTER (WHERE win AND NOT home) AS away_wins,
       count(*) FILTER (WHERE win) / count(*) AS win_pct
FROM sides GROUP BY ALL
