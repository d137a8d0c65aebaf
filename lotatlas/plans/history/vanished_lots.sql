SELECT lot_id, coalesce(office_id, '') AS office_id, upper(trim(states.status, $white_space)) AS status, last_seen,
    (epoch_us((SELECT max(seen_at) FROM catalog_feed)) - epoch_us(last_seen)) // 86400000000 AS days_unseen
FROM (
    SELECT lot_id, office_id, status, seen_at AS last_seen FROM catalog_feed
    QUALIFY row_number() OVER (PARTITION BY lot_id ORDER BY seen_at DESC, record_id DESC) = 1
    UNION ALL SELECT lot_id, office_id, status, ingested_at FROM lots ANTI JOIN catalog_feed USING (lot_id)
) AS states
WHERE upper(trim(states.status, $white_space)) IN ('TAYANG', 'BERLANGSUNG') AND days_unseen >= 21
