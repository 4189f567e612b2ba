-- Sessions of games at most 20 minutes apart, per player and division.
WITH pg AS ({{player_games}}),
l AS (SELECT *, lag(end_time) OVER (PARTITION BY username, division ORDER BY end_time, id) AS prev FROM pg),
f AS (SELECT *, CASE WHEN prev IS NULL OR date_diff('microsecond', prev, end_time) > 1200000000 THEN 1 ELSE 0 END AS new FROM l),
s AS (SELECT *, sum(new) OVER (PARTITION BY username, division ORDER BY end_time, id ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT username, division, min(end_time) AS session_start, max(end_time) AS session_end,
  CAST(count(*) AS BIGINT) AS n_games, CAST(count(*) FILTER (WHERE user_result = 'win') AS BIGINT) AS wins
FROM s GROUP BY username, division, sid
