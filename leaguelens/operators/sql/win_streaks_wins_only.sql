-- Runs of consecutive wins, at least two, active divisions.
WITH pg AS ({{player_games}}),
n AS (
  SELECT *, sum(CASE WHEN user_result <> 'win' THEN 1 END)
    OVER (PARTITION BY username, division ORDER BY end_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM pg WHERE division IN (SELECT id FROM division WHERE is_active)
)
SELECT username, division, CAST(count(*) AS BIGINT) AS streak, min(end_time) AS streak_start
FROM n WHERE user_result = 'win' GROUP BY username, division, run HAVING count(*) >= 2
