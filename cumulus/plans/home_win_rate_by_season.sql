-- Share of decided games won at home, per season.
SELECT season, count(*) AS decided_games, count(*) FILTER (WHERE home_team_wins = 1) AS home_wins,
       count(*) FILTER (WHERE home_team_wins = 1) / count(*) AS home_win_rate
FROM games WHERE home_team_wins IS NOT NULL
GROUP BY season
