-- Triangles among each player's teammates, and their share of all pairs of teammates.
WITH sides AS (
  SELECT DISTINCT game_id, team_id, player_id FROM game_details
), links AS (
  SELECT DISTINCT a.player_id AS p, b.player_id AS q
  FROM sides a JOIN sides b USING (game_id, team_id)
  WHERE a.player_id <> b.player_id
), degrees AS (
  SELECT p, count(*) AS n FROM links GROUP BY p
), closed AS (
  SELECT x.p, count(*) AS n
  FROM links x JOIN links y ON x.p = y.p AND x.q < y.q JOIN links z ON z.p = x.q AND z.q = y.q
  GROUP BY x.p
)
SELECT s.player_id, coalesce(d.n, 0) AS teammates, coalesce(c.n, 0) AS triangles,
       CASE WHEN d.n > 1 THEN coalesce(c.n, 0) / (d.n * (d.n - 1) / 2) END AS clustering
FROM (SELECT DISTINCT player_id FROM sides) s
LEFT JOIN degrees d ON d.p = s.player_id
LEFT JOIN closed c ON c.p = s.player_id
