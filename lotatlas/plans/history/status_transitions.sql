-- uses: feed_records
WITH starts AS (
    SELECT id, seen_at, record_id, upper(trim(status, $white_space)) AS state
    FROM feed_records WHERE state <> ''
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY seen_at, record_id)
), moves AS (
    SELECT id, lag(state) OVER life AS from_status, state AS to_status,
        (epoch_us(seen_at) - epoch_us(lag(seen_at) OVER life)) / 3.6e9 AS duration
    FROM starts WINDOW life AS (PARTITION BY id ORDER BY seen_at, record_id)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT id) AS lots, median(duration) AS median_hours
FROM moves
WHERE from_status IS NOT NULL
GROUP BY ALL
