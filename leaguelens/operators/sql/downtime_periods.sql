-- Runs of consecutive overview rows with downtime.
WITH a AS ({{active_snapshots}}),
{{_overview}},
i AS (SELECT *, row_number() OVER (PARTITION BY division, username ORDER BY ts)
              - row_number() OVER (PARTITION BY division, username, downtime ORDER BY ts) AS grp FROM ov)
SELECT division, username, min(ts) AS period_start, max(ts) AS period_end, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(5 * count(*) AS BIGINT) AS minutes
FROM i WHERE downtime = 5 GROUP BY division, username, grp
