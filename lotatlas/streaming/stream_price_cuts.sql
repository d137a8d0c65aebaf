-- uses: feed_records
SELECT record_id, lot_id, seen_at, min(reserve_price) OVER earlier AS old_price, reserve_price AS new_price,
    (old_price - new_price) / old_price AS cut_share
FROM feed_records
WHERE reserve_price > 0
WINDOW earlier AS (PARTITION BY lot_id ORDER BY seen_at, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY new_price < old_price
