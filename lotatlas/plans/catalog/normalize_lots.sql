-- uses: feed_records
SELECT id, lot_id, title, reserve_price, deposit,
    coalesce(COLUMNS('^(deposit_deadline|location_name|office_.*|starts_at|ends_at|status|bid_method)$'), ''),
    coalesce(lot_version, 0) AS lot_version, seen_at AS ingested_at, record_id
FROM feed_records
