-- Several stored rows for one division, player and UTC minute.
SELECT division, username, date_trunc('minute', ts) AS minute, CAST(count(*) AS BIGINT) AS n_rows,
  min(ts) AS first_ts, max(ts) AS last_ts, CAST(count(DISTINCT trophy) AS BIGINT) AS distinct_trophies
FROM division_stats GROUP BY 1, 2, 3 HAVING count(*) >= 2
