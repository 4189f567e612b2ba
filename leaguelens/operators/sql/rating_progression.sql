-- Rating at first and last game, range and change per player and time class.
WITH pg AS ({{player_games}}),
o AS (SELECT *, row_number() OVER (PARTITION BY username, time_class ORDER BY end_time, id) AS r1,
               row_number() OVER (PARTITION BY username, time_class ORDER BY end_time DESC, id DESC) AS r2 FROM pg)
SELECT username, time_class, CAST(count(*) AS BIGINT) AS n_games,
  max(CASE WHEN r1 = 1 THEN user_rating END) AS first_rating,
  max(CASE WHEN r2 = 1 THEN user_rating END) AS last_rating,
  min(user_rating) AS min_rating, max(user_rating) AS max_rating,
  CAST(max(CASE WHEN r2 = 1 THEN user_rating END) - max(CASE WHEN r1 = 1 THEN user_rating END) AS INTEGER) AS change
FROM o GROUP BY username, time_class
