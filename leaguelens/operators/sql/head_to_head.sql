-- Results between pairs of tracked players.
WITH t AS (SELECT DISTINCT lower(upper(username)) AS name FROM games),
g AS (
  SELECT id, lower(upper(white_username)) AS w, lower(upper(black_username)) AS b, white_result, black_result FROM games
),
p AS (
  SELECT id, least(w, b) AS player_a, greatest(w, b) AS player_b,
    CASE WHEN w < b THEN white_result ELSE black_result END AS ar,
    CASE WHEN w < b THEN black_result ELSE white_result END AS br
  FROM g WHERE w IN (SELECT name FROM t) AND b IN (SELECT name FROM t) AND w <> b
)
SELECT player_a, player_b, CAST(count(DISTINCT id) AS BIGINT) AS n_games,
  CAST(count(*) FILTER (WHERE ar = 'win') AS BIGINT) AS a_wins,
  CAST(count(*) FILTER (WHERE br = 'win') AS BIGINT) AS b_wins,
  CAST(count(*) FILTER (WHERE coalesce(ar = 'win', false) = false AND coalesce(br = 'win', false) = false) AS BIGINT) AS draws
FROM p GROUP BY player_a, player_b
