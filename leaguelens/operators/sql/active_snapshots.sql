-- Polls of active divisions, floored to the minute and shown at UTC+1; the latest raw poll per player and minute.
WITH s AS (
  SELECT st.*, date_trunc('minute', st.ts) AS minute
  FROM division_stats st
  WHERE EXISTS (SELECT 1 FROM division d WHERE d.id = st.division AND d.is_active)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY division, username, minute ORDER BY ts DESC, id DESC) AS rn
  FROM s
)
SELECT minute + INTERVAL 1 HOUR AS ts, division, username, ranking, trophy
FROM ranked WHERE rn = 1
