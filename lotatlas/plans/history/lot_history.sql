-- uses: feed_records
WITH marked AS (
    SELECT id, seen_at, record_id, reserve_price, coalesce(status, '') AS state,
        (reserve_price, state) IS DISTINCT FROM lag((reserve_price, state))
            OVER (PARTITION BY id ORDER BY seen_at, record_id) AS begins
    FROM feed_records
), numbered AS (
    SELECT *, CAST(count(*) FILTER (begins) OVER (PARTITION BY id ORDER BY seen_at, record_id) AS INTEGER) AS period
        FROM marked
)
SELECT id, period, reserve_price, state AS status, min(seen_at) AS valid_from,
    lead(min(seen_at)) OVER (PARTITION BY id ORDER BY period) AS valid_to, count(*) AS sightings
FROM numbered
GROUP BY id, period, reserve_price, state
