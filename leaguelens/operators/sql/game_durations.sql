-- Seconds since the player's previous game in the division; NULL when first or after 20 minutes.
WITH pg AS ({{player_games}}),
l AS (SELECT *, lag(end_time) OVER (PARTITION BY username, division ORDER BY end_time, id) AS prev FROM pg)
SELECT id, division, username, white_username, white_rating, white_result, black_username, black_rating,
  black_result, url, time_control, time_class, rules, end_time, user_color, user_rating, user_result,
  opponent_rating, opponent_result, opening, opening_code, opening_short,
  CASE WHEN date_diff('microsecond', prev, end_time) <= 1200000000
       THEN date_diff('microsecond', prev, end_time) / 1000000.0 END AS duration
FROM l
