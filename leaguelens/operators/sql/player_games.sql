-- Every stored game from the tracked player's side, exact name match.
SELECT g.id, g.division, g.username, g.white_username, g.white_rating, g.white_result,
  g.black_username, g.black_rating, g.black_result, g.url, g.time_control, g.time_class, g.rules,
  g.end_time + INTERVAL 1 HOUR AS end_time,
  CASE WHEN g.white_username = g.username THEN 'white' ELSE 'black' END AS user_color,
  CASE WHEN g.white_username = g.username THEN g.white_rating ELSE g.black_rating END AS user_rating,
  CASE WHEN g.white_username = g.username THEN g.white_result ELSE g.black_result END AS user_result,
  CASE WHEN g.white_username = g.username THEN g.black_rating ELSE g.white_rating END AS opponent_rating,
  CASE WHEN g.white_username = g.username THEN g.black_result ELSE g.white_result END AS opponent_result,
  g.opening, g.opening_code, o.name AS opening_short
FROM games g LEFT JOIN opening o ON o.code = g.opening_code AND g.rules = 'chess'
