-- Rank change over the last hour for players of each division's latest poll.
WITH a AS ({{active_snapshots}}),
l AS (SELECT division, max(ts) AS mx FROM a GROUP BY division)
SELECT n.division, n.username, n.ts, n.ranking, p.ranking AS ranking_60min, CAST(p.ranking - n.ranking AS INTEGER) AS moved
FROM a n JOIN l ON l.division = n.division AND n.ts = l.mx
LEFT JOIN a p ON p.division = n.division AND p.username IS NOT DISTINCT FROM n.username AND p.ts = n.ts - INTERVAL 60 MINUTE
