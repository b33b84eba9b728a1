-- Values outside the allowed sets of enumerated source columns.
SELECT 'game_details' AS table_name, 'start_position' AS column_name,
       start_position AS value, count(*) AS rows
FROM game_details WHERE start_position NOT IN ('F', 'C', 'G')
GROUP BY ALL
UNION ALL
SELECT 'games', 'home_team_wins', CAST(home_team_wins AS VARCHAR), count(*)
FROM games WHERE home_team_wins NOT IN (0, 1)
GROUP BY ALL
