-- Declared checks on stored standings polls. One row per check with its violation count.
SELECT 'id' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS failures FROM division_stats
UNION ALL
SELECT 'ts' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE ts IS NULL) AS BIGINT) AS failures FROM division_stats
UNION ALL
SELECT 'division' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE division IS NULL) AS BIGINT) AS failures FROM division_stats
UNION ALL
SELECT 'username' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE username IS NULL) AS BIGINT) AS failures FROM division_stats
UNION ALL
SELECT 'ranking' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE ranking IS NULL) AS BIGINT) AS failures FROM division_stats
UNION ALL
SELECT 'trophy' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE trophy IS NULL) AS BIGINT) AS failures FROM division_stats
UNION ALL
SELECT 'id', 'unique', CAST((SELECT count(*) FROM (SELECT id FROM division_stats WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT)
