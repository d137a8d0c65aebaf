-- uses: detail_turns
SELECT listed_lot_id AS requested_lot_id, response_id, id, if(response_id IS NULL, 'missing', error) AS error
FROM detail_turns
WHERE mode = 'pending'
