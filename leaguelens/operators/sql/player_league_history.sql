-- Final standings per folded player name with the division's level and start.
SELECT lower(upper(f.username)) AS player, f.division, d.level, d.start_time, f.trophy, f.ranking
FROM ({{final_standings}}) f JOIN division d ON d.id = f.division
