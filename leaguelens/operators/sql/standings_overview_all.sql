-- The overview for every active snapshot row.
WITH a AS ({{active_snapshots}}),
{{_overview}}
SELECT * FROM ov
