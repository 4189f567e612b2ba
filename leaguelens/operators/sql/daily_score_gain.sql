-- Trophy gain per player, division and local day.
WITH a AS ({{active_snapshots}}),
r AS (SELECT *, CAST(ts AS DATE) AS day,
        first_value(trophy) OVER (PARTITION BY division, username, CAST(ts AS DATE) ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS ft,
        last_value(trophy) OVER (PARTITION BY division, username, CAST(ts AS DATE) ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS lt
      FROM a)
SELECT division, username, day, any_value(ft) AS first_trophy, any_value(lt) AS last_trophy,
  CAST(any_value(lt) - any_value(ft) AS INTEGER) AS gain, CAST(count(*) AS BIGINT) AS n_snapshots
FROM r GROUP BY division, username, day
