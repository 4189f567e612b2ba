-- Points gained per game for each active snapshot player.
WITH a AS ({{active_snapshots}}),
r AS (SELECT *, row_number() OVER (PARTITION BY division, username ORDER BY ts) AS r1,
               row_number() OVER (PARTITION BY division, username ORDER BY ts DESC) AS r2 FROM a),
g AS (SELECT division, username, CAST(max(CASE WHEN r2 = 1 THEN trophy END) - max(CASE WHEN r1 = 1 THEN trophy END) AS INTEGER) AS gain FROM r GROUP BY division, username),
c AS (SELECT g.division, g.username, g.gain,
        (SELECT count(*) FROM games x WHERE x.division = g.division AND lower(upper(x.username)) = lower(upper(g.username))) AS n
      FROM g)
SELECT division, username, gain, CAST(n AS BIGINT) AS games, CASE WHEN n > 0 THEN gain / n END AS points_per_game FROM c
