-- uses: map_points
SELECT * FROM map_points ORDER BY reserve_price, lot_id, detail_id LIMIT 500
