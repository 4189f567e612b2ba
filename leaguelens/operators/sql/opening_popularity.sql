-- Games, players and win rate per short opening name.
SELECT opening_short, CAST(count(*) AS BIGINT) AS n_games, CAST(count(DISTINCT username) AS BIGINT) AS n_players,
  avg(CASE WHEN user_result = 'win' THEN 1.0 ELSE 0.0 END) AS win_rate
FROM ({{player_games}}) pg WHERE opening_short IS NOT NULL GROUP BY opening_short
