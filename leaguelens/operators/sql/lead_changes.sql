-- Times when a division's first-ranked player changes.
WITH l AS (SELECT division, ts, min(username) AS leader FROM ({{active_snapshots}}) a WHERE ranking = 1 GROUP BY division, ts),
p AS (SELECT *, lag(leader) OVER (PARTITION BY division ORDER BY ts) AS previous_leader,
             row_number() OVER (PARTITION BY division ORDER BY ts) AS n FROM l)
SELECT division, ts, leader, previous_leader FROM p WHERE n = 1 OR leader IS DISTINCT FROM previous_leader
