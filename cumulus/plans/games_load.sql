-- Games whose result agrees with their score.
SELECT * FROM games
WHERE NOT coalesce(home_team_id = visitor_team_id, false)
  AND NOT coalesce(home_team_wins NOT IN (0, 1), false)
  AND NOT coalesce(home_team_wins = 1 AND pts_home <= pts_away, false)
  AND NOT coalesce(home_team_wins = 0 AND pts_home >= pts_away, false)
