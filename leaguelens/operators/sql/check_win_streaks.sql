-- Declared checks on win streaks. One row per check with its violation count.
WITH o AS ({{win_streaks}})
SELECT 'username' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE username IS NULL) AS BIGINT) AS failures FROM o
UNION ALL
SELECT 'division' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE division IS NULL) AS BIGINT) AS failures FROM o
UNION ALL
SELECT 'streak' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE streak IS NULL) AS BIGINT) AS failures FROM o
UNION ALL
SELECT 'streak_start' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE streak_start IS NULL) AS BIGINT) AS failures FROM o
UNION ALL
SELECT 'division', 'relationships', CAST(count(*) FILTER (WHERE division IS NOT NULL AND division NOT IN (SELECT id FROM division WHERE id IS NOT NULL)) AS BIGINT) FROM o
