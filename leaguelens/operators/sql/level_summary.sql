-- Divisions, players and winning scores per level.
WITH f AS (SELECT f.*, d.level FROM ({{final_standings}}) f JOIN division d ON d.id = f.division),
w AS (SELECT level, division, max(trophy) AS top FROM f GROUP BY level, division)
SELECT w.level, CAST(count(*) AS BIGINT) AS n_divisions,
  CAST((SELECT count(*) FROM f WHERE f.level IS NOT DISTINCT FROM w.level) AS BIGINT) AS n_players,
  max(top) AS top_trophy, avg(top) AS avg_winner_trophy
FROM w GROUP BY w.level
