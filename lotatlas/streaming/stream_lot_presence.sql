-- uses: feed_records
WITH marked AS (
    SELECT *, seen_at > lag(seen_at) OVER (PARTITION BY lot_id ORDER BY seen_at, record_id)
        + INTERVAL 168 HOUR AS is_back
    FROM feed_records
)
SELECT lot_id, min(seen_at) AS first_seen, max(seen_at) AS last_seen, count(*) AS sightings,
    last(status ORDER BY seen_at, record_id) AS last_status
FROM (SELECT *, count(*) FILTER (is_back) OVER (PARTITION BY lot_id ORDER BY seen_at, record_id) AS spell FROM marked)
GROUP BY lot_id, spell
