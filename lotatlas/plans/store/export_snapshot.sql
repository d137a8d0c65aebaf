SELECT 'lots' AS table_name, true AS written, count(*) AS row_count, count(DISTINCT lot_id) AS lot_ids,
    max(ingested_at) AS newest
FROM lots
UNION ALL
SELECT 'lot_details', count(*) > 0, count(*), count(DISTINCT lot_id), max(ingested_at) FROM lot_details
