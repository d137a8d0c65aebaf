-- uses: upsert_lots
SELECT lot_id, count(*) AS holders, count(*) FILTER (id IN (SELECT id FROM catalog_feed)) AS sighted
FROM upsert_lots
GROUP BY lot_id
HAVING holders > 1
