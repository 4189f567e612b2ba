-- Games, wins, draws and losses per player and division.
SELECT username, division, CAST(count(*) AS BIGINT) AS games,
  CAST(count(*) FILTER (WHERE user_result = 'win') AS BIGINT) AS wins,
  CAST(count(*) FILTER (WHERE coalesce(user_result = 'win', false) = false AND coalesce(opponent_result = 'win', false) = false) AS BIGINT) AS draws,
  CAST(count(*) FILTER (WHERE opponent_result = 'win') AS BIGINT) AS losses,
  min(end_time) AS first_end, max(end_time) AS last_end
FROM ({{player_games}}) pg GROUP BY username, division
