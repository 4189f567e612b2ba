-- Games per time class and local hour.
SELECT time_class, CAST(hour(end_time + INTERVAL 1 HOUR) AS INTEGER) AS hour, CAST(count(DISTINCT id) AS BIGINT) AS n_games
FROM games GROUP BY 1, 2
