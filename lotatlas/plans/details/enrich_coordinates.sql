-- uses: detail_turns
SELECT listed_lot_id AS requested_lot_id, id, address, latitude, longitude FROM detail_turns WHERE mode = 'pending'
