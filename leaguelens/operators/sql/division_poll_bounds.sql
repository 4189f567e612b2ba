-- First and last snapshot time and distinct snapshot times per active division.
SELECT division, min(ts) AS min_ts, max(ts) AS max_ts, CAST(count(DISTINCT ts) AS BIGINT) AS n_polls
FROM ({{active_snapshots}}) a GROUP BY division
