-- Declared checks on the division table. One row per check with its violation count.
SELECT 'id' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS failures FROM division
UNION ALL
SELECT 'level' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE level IS NULL) AS BIGINT) AS failures FROM division
UNION ALL
SELECT 'description' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE description IS NULL) AS BIGINT) AS failures FROM division
UNION ALL
SELECT 'start_time' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE start_time IS NULL) AS BIGINT) AS failures FROM division
UNION ALL
SELECT 'end_time' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE end_time IS NULL) AS BIGINT) AS failures FROM division
UNION ALL
SELECT 'is_active' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE is_active IS NULL) AS BIGINT) AS failures FROM division
UNION ALL
SELECT 'id', 'unique', CAST((SELECT count(*) FROM (SELECT id FROM division WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT)
