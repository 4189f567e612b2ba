-- Poller health per division.
SELECT division, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT username) AS BIGINT) AS n_players,
  CAST(count(DISTINCT ts) AS BIGINT) AS n_polls,
  CAST(count(DISTINCT CASE WHEN minute(ts) % 5 <> 0 THEN ts END) AS BIGINT) AS off_grid_polls,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM division_stats GROUP BY division
