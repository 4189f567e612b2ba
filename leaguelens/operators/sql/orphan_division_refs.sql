-- Division values of polls and games that match no stored division, with row counts.
SELECT 'division_stats' AS source, division, CAST(count(*) AS BIGINT) AS n_rows FROM division_stats
WHERE division IS NOT NULL AND division NOT IN (SELECT id FROM division WHERE id IS NOT NULL) GROUP BY division
UNION ALL
SELECT 'games', division, CAST(count(*) AS BIGINT) FROM games
WHERE division IS NOT NULL AND division NOT IN (SELECT id FROM division WHERE id IS NOT NULL) GROUP BY division
