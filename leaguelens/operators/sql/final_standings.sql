-- Standings at each division's greatest raw poll time, larger id first on repeats.
WITH l AS (SELECT * FROM division_stats s WHERE ts = (SELECT max(ts) FROM division_stats x WHERE x.division = s.division)),
r AS (SELECT *, row_number() OVER (PARTITION BY division, username ORDER BY id DESC) AS rn FROM l)
SELECT division, username, ts, trophy, ranking FROM r WHERE rn = 1
