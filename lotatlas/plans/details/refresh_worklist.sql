SELECT lot_id, ingested_at, row_number() OVER (ORDER BY ingested_at DESC, lot_id) AS position,
    (SELECT max(ingested_at) FROM lot_details WHERE lot_details.lot_id = lots.lot_id) AS detail_ingested_at
FROM lots
