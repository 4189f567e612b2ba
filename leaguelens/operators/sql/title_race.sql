-- Distance to the lead at each division's latest poll, and score and place at the end at the last day's pace.
WITH a AS ({{active_snapshots}}),
n AS (SELECT * FROM a WHERE ts = (SELECT max(ts) FROM a x WHERE x.division = a.division)),
e AS (
  SELECT n.*, greatest(0, datediff('minute', n.ts - INTERVAL 1 HOUR, d.end_time)) AS minutes_left,
    (SELECT min(ts) FROM a p WHERE p.division = n.division AND p.username IS NOT DISTINCT FROM n.username AND p.ts >= n.ts - INTERVAL 24 HOUR) AS since
  FROM n JOIN division d ON d.id = n.division
), g AS (
  SELECT e.*, e.trophy - p.trophy AS gain, datediff('minute', e.since, e.ts) AS covered
  FROM e JOIN a p ON p.division = e.division AND p.username IS NOT DISTINCT FROM e.username AND p.ts = e.since
), r AS (
  SELECT g.*, CASE WHEN covered > 0 THEN trophy + (gain * minutes_left - ((gain * minutes_left) % covered + covered) % covered) // covered END AS projected_trophy
  FROM g
)
SELECT division, username, ts, trophy, ranking,
  CAST(max(trophy) OVER (PARTITION BY division) - trophy AS INTEGER) AS behind, minutes_left, projected_trophy,
  CASE WHEN projected_trophy IS NOT NULL THEN rank() OVER (PARTITION BY division ORDER BY projected_trophy DESC NULLS LAST) END AS projected_ranking
FROM r
