-- uses: upsert_lots
WITH merged AS (SELECT id, lot_id, id IN (SELECT id FROM catalog_feed) AS is_new FROM upsert_lots)
SELECT key, value, count(*) AS holders, count(*) FILTER (is_new) AS incoming,
    min(id) FILTER (NOT is_new) AS stored_id, min(id) FILTER (is_new) AS incoming_id
FROM (SELECT 'id' AS key, id AS value, * FROM merged UNION ALL SELECT 'lot_id', lot_id, * FROM merged)
GROUP BY key, value
HAVING holders > 1
