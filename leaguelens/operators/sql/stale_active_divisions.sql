-- Active divisions whose week ended before the last stored poll.
SELECT id, end_time, CAST(floor(date_diff('second', end_time, (SELECT max(ts) FROM division_stats)) / 3600) AS BIGINT) AS hours_over
FROM division WHERE is_active AND end_time < (SELECT max(ts) FROM division_stats)
