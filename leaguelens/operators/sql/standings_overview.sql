-- The overview, keeping rank 20 or better after all values are computed.
WITH a AS ({{active_snapshots}}),
{{_overview}}
SELECT * FROM ov WHERE ranking <= 20
