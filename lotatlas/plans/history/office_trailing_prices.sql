-- uses: feed_records
SELECT record_id, office_id, reserve_price, count(*) OVER week_before AS peers,
    avg(reserve_price) OVER week_before AS peer_mean,
    reserve_price / peer_mean AS ratio
FROM feed_records
WHERE trim(office_id, $white_space) <> '' AND reserve_price > 0
WINDOW week_before AS (PARTITION BY office_id ORDER BY epoch_us(seen_at) RANGE BETWEEN 604800000000 PRECEDING
    AND 1 PRECEDING)
