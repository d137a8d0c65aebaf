-- uses: detail_turns
SELECT listed_lot_id AS requested_lot_id, id,
    CASE WHEN geocoded THEN latitude END AS latitude, CASE WHEN geocoded THEN longitude END AS longitude
FROM detail_turns
WHERE mode = 'pending'
