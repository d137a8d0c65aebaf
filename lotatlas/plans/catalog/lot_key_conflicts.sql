-- uses: upsert_lots
SELECT lot_id, count(*) AS n, string_agg(id, ',' ORDER BY id) AS ids,
    (SELECT min(id) FROM lots WHERE lots.lot_id = merged.lot_id) AS stored_id
FROM upsert_lots AS merged
GROUP BY lot_id
HAVING count(*) > 1
