-- uses: search_matches
SELECT search_id, CAST(row_number() OVER (PARTITION BY search_id ORDER BY reserve_price, lot_id,
    detail_id) AS INTEGER) AS position,
    lot_id, detail_id, reserve_price, count(*) OVER (PARTITION BY search_id) AS matches
FROM search_matches
QUALIFY position <= 500
