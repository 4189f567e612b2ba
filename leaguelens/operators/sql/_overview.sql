latest AS (SELECT division, max(ts) AS mx FROM a GROUP BY division),
j AS (
  SELECT a.*, p5.trophy AS t5, p15.trophy AS t15, p60.trophy AS t60, p1d.trophy AS t1d, p2d.trophy AS t2d, latest.mx
  FROM a
  JOIN latest ON latest.division = a.division
  LEFT JOIN a p5 ON p5.division = a.division AND p5.username IS NOT DISTINCT FROM a.username AND p5.ts = a.ts - INTERVAL 5 MINUTE
  LEFT JOIN a p15 ON p15.division = a.division AND p15.username IS NOT DISTINCT FROM a.username AND p15.ts = a.ts - INTERVAL 15 MINUTE
  LEFT JOIN a p60 ON p60.division = a.division AND p60.username IS NOT DISTINCT FROM a.username AND p60.ts = a.ts - INTERVAL 60 MINUTE
  LEFT JOIN a p1d ON p1d.division = a.division AND p1d.username IS NOT DISTINCT FROM a.username AND p1d.ts = a.ts - INTERVAL 1 DAY
  LEFT JOIN a p2d ON p2d.division = a.division AND p2d.username IS NOT DISTINCT FROM a.username AND p2d.ts = a.ts - INTERVAL 2 DAY
),
d AS (
  SELECT *, CAST(CASE WHEN t5 = trophy AND t15 = trophy THEN 5 ELSE 0 END AS INTEGER) AS downtime FROM j
),
ov AS (
  SELECT ts, division, username, ranking, trophy,
    CAST(CASE WHEN ts = mx THEN 1 ELSE 0 END AS INTEGER) AS is_most_recent,
    downtime,
    CAST(trophy - t60 AS INTEGER) AS delta_60min,
    CAST(trophy - t1d AS INTEGER) AS delta_1d,
    CAST(trophy - t2d AS INTEGER) AS delta_2d,
    CAST(sum(downtime) OVER (PARTITION BY division, username ORDER BY ts ROWS BETWEEN 288 PRECEDING AND CURRENT ROW) AS BIGINT) AS downtime_1d,
    CAST(sum(downtime) OVER (PARTITION BY division, username ORDER BY ts ROWS BETWEEN 576 PRECEDING AND CURRENT ROW) AS BIGINT) AS downtime_2d
  FROM d
)
