-- Declared checks on the standings overview. One row per check with its violation count.
WITH o AS ({{standings_overview}})
SELECT 'ts' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE ts IS NULL) AS BIGINT) AS failures FROM o
UNION ALL
SELECT 'division' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE division IS NULL) AS BIGINT) AS failures FROM o
UNION ALL
SELECT 'username' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE username IS NULL) AS BIGINT) AS failures FROM o
UNION ALL
SELECT 'ranking' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE ranking IS NULL) AS BIGINT) AS failures FROM o
UNION ALL
SELECT 'trophy' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE trophy IS NULL) AS BIGINT) AS failures FROM o
UNION ALL
SELECT 'is_most_recent' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE is_most_recent IS NULL) AS BIGINT) AS failures FROM o
UNION ALL
SELECT 'downtime' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE downtime IS NULL) AS BIGINT) AS failures FROM o
UNION ALL
SELECT 'is_most_recent', 'accepted_values', CAST(count(DISTINCT is_most_recent) FILTER (WHERE is_most_recent NOT IN (0, 1)) AS BIGINT) FROM o
UNION ALL
SELECT 'downtime', 'accepted_values', CAST(count(DISTINCT downtime) FILTER (WHERE downtime NOT IN (0, 5)) AS BIGINT) FROM o
UNION ALL
SELECT 'division', 'relationships', CAST(count(*) FILTER (WHERE division IS NOT NULL AND division NOT IN (SELECT id FROM division WHERE id IS NOT NULL)) AS BIGINT) FROM o
