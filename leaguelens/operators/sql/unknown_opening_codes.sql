-- Opening codes of standard games that the lookup lacks.
SELECT opening_code, CAST(count(*) AS BIGINT) AS n_games FROM games g
WHERE rules = 'chess' AND opening_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM opening o WHERE o.code = g.opening_code)
GROUP BY opening_code
