-- uses: details_after_runs
WITH stored AS (FROM details_after_runs WHERE mode = 'merged'), turns AS (FROM detail_turns WHERE mode = 'merged')
SELECT 'rows' AS metric, 'lots' AS label, count(*) AS n FROM ingest_catalog
UNION ALL SELECT 'rows', 'lot_details', count(*) FROM stored
UNION ALL SELECT 'rows', 'located', count(latitude + longitude) FROM stored
UNION ALL SELECT 'status', coalesce(status, ''), count(*) FROM ingest_catalog GROUP BY ALL
UNION ALL SELECT 'details', 'saved', count(id) FROM turns
UNION ALL SELECT 'details', 'failed', count(*) - count(id) FROM turns
UNION ALL SELECT 'details', 'geocoded', count(*) FILTER (geocoded) FROM turns
UNION ALL
SELECT 'ledger', '2026-06', coalesce(max(used), 0) + (SELECT count(*) FROM turns WHERE geocoded)
FROM geocode_ledger WHERE usage_month = '2026-06'
