-- Grid slots, from each division's first to last snapshot in 5-minute steps, with no snapshot.
WITH a AS ({{active_snapshots}}),
b AS (SELECT division, min(ts) AS lo, max(ts) AS hi FROM a GROUP BY division),
grid AS (SELECT division, unnest(generate_series(lo, hi, INTERVAL 5 MINUTE)) AS ts FROM b),
polls AS (SELECT DISTINCT division, ts FROM a),
g AS (SELECT grid.division, grid.ts, p.ts IS NOT NULL AS has FROM grid LEFT JOIN polls p ON p.division = grid.division AND p.ts = grid.ts),
n AS (
  SELECT *,
    max(CASE WHEN has THEN ts END) OVER (PARTITION BY division ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_ts,
    min(CASE WHEN has THEN ts END) OVER (PARTITION BY division ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_ts
  FROM g
)
SELECT division, ts, last_ts, next_ts FROM n WHERE NOT has
