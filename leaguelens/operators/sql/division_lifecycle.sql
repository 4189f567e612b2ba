-- Each division's first and last poll and game, and its best-ranked player once polls go beyond its week.
WITH f AS ({{final_standings}})
SELECT d.id AS division,
  (SELECT min(ts) FROM division_stats s WHERE s.division = d.id) AS first_poll,
  (SELECT max(ts) FROM division_stats s WHERE s.division = d.id) AS last_poll,
  (SELECT min(end_time) FROM games g WHERE g.division = d.id) AS first_game,
  (SELECT max(end_time) FROM games g WHERE g.division = d.id) AS last_game,
  w.username AS winner, w.trophy AS winner_trophy
FROM division d LEFT JOIN (
  SELECT *, row_number() OVER (PARTITION BY division ORDER BY ranking, username NULLS LAST) AS place FROM f
) w ON w.division = d.id AND w.place = 1 AND d.end_time < (SELECT max(ts) FROM division_stats)
