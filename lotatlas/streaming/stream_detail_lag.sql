SELECT record_id, lot_id, response_id, (epoch_us(fetched_at) - epoch_us(seen_at)) // 1000000 AS lag_seconds
FROM catalog_feed LEFT JOIN detail_responses
    ON requested_lot_id = lot_id AND http_status < 400 AND fetched_at BETWEEN seen_at AND seen_at + INTERVAL 48 HOUR
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY fetched_at, response_id) = 1
