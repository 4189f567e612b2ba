-- Runs that reach their division's longest run.
WITH w AS ({{win_streaks}})
SELECT username, division, streak, streak_start FROM w
WHERE streak = (SELECT max(streak) FROM w w2 WHERE w2.division = w.division)
