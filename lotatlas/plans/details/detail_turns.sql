-- uses: latest_attempts, ingest_catalog
-- The worklists of four runs in June: over the pending lots and over all lots, before and after the catalog merge.
SELECT mode, worklist.lot_id AS listed_lot_id, attempt.*, row_number() OVER turns AS position, used,
    latitude IS NOT NULL AND used + count(latitude) OVER turns <= 1000 AS geocoded
FROM (
    SELECT 'all' AS mode, lot_id, ingested_at FROM lots
    UNION ALL SELECT 'pending', lot_id, ingested_at FROM lots ANTI JOIN lot_details USING (lot_id)
    UNION ALL SELECT 'merged', lot_id, ingested_at FROM ingest_catalog ANTI JOIN lot_details USING (lot_id)
    UNION ALL SELECT 'refreshed', lot_id, ingested_at FROM ingest_catalog
) AS worklist
LEFT JOIN latest_attempts AS attempt ON requested_lot_id = worklist.lot_id,
(SELECT coalesce(max(used), 0) AS used FROM geocode_ledger WHERE usage_month = '2026-06')
WINDOW turns AS (PARTITION BY mode ORDER BY ingested_at DESC, worklist.lot_id)
