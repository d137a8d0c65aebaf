-- uses: feed_records
SELECT record_id, id, feed.lot_version,
    greatest(lots.lot_version, max(feed.lot_version) OVER earlier) AS highest_before,
    record_id = max(record_id) OVER (PARTITION BY id) AS survives
FROM feed_records AS feed LEFT JOIN lots USING (id)
WINDOW earlier AS (PARTITION BY id ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY feed.lot_version < highest_before
