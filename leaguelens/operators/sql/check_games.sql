-- Declared checks on stored games. One row per check with its violation count.
SELECT 'id' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS failures FROM games
UNION ALL
SELECT 'username' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE username IS NULL) AS BIGINT) AS failures FROM games
UNION ALL
SELECT 'white_username' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE white_username IS NULL) AS BIGINT) AS failures FROM games
UNION ALL
SELECT 'white_rating' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE white_rating IS NULL) AS BIGINT) AS failures FROM games
UNION ALL
SELECT 'white_result' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE white_result IS NULL) AS BIGINT) AS failures FROM games
UNION ALL
SELECT 'black_username' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE black_username IS NULL) AS BIGINT) AS failures FROM games
UNION ALL
SELECT 'black_rating' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE black_rating IS NULL) AS BIGINT) AS failures FROM games
UNION ALL
SELECT 'black_result' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE black_result IS NULL) AS BIGINT) AS failures FROM games
UNION ALL
SELECT 'url' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE url IS NULL) AS BIGINT) AS failures FROM games
UNION ALL
SELECT 'time_control' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE time_control IS NULL) AS BIGINT) AS failures FROM games
UNION ALL
SELECT 'time_class' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE time_class IS NULL) AS BIGINT) AS failures FROM games
UNION ALL
SELECT 'rules' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE rules IS NULL) AS BIGINT) AS failures FROM games
UNION ALL
SELECT 'end_time' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE end_time IS NULL) AS BIGINT) AS failures FROM games
UNION ALL
SELECT 'id', 'unique', CAST((SELECT count(*) FROM (SELECT id FROM games WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT)
UNION ALL
SELECT 'time_class', 'accepted_values', CAST(count(DISTINCT time_class) FILTER (WHERE time_class NOT IN ('rapid', 'bullet', 'blitz', 'daily')) AS BIGINT) FROM games
UNION ALL
SELECT 'rules', 'accepted_values', CAST(count(DISTINCT rules) FILTER (WHERE rules NOT IN ('bughouse', 'kingofthehill', 'chess', 'chess960', 'threecheck')) AS BIGINT) FROM games
