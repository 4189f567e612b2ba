-- Games whose tracked name equals neither side exactly.
SELECT id, username, white_username, black_username,
  coalesce(lower(upper(username)) = lower(upper(white_username)), false)
  OR coalesce(lower(upper(username)) = lower(upper(black_username)), false) AS matches_ignoring_case
FROM games
WHERE NOT coalesce(username = white_username, false) AND NOT coalesce(username = black_username, false)
