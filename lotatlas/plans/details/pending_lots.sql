SELECT lot_id, ingested_at, row_number() OVER (ORDER BY ingested_at DESC, lot_id) AS position
FROM lots ANTI JOIN lot_details USING (lot_id)
