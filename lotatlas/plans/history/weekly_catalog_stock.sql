-- uses: feed_records
SELECT CAST(monday AS DATE) AS as_of, coalesce(office_id, '') AS office_id, coalesce(status, '') AS status,
    count(*) AS lots,
    CAST(sum(greatest(reserve_price, 0)) AS DECIMAL(38, 0)) AS total_reserve
FROM (
    SELECT *
    FROM generate_series(TIMESTAMP '2026-04-06', TIMESTAMP '2026-06-29', INTERVAL 7 DAY) AS mondays(monday)
    JOIN (FROM feed_records UNION ALL BY NAME FROM lots) ON seen_at IS NULL OR seen_at < monday
    QUALIFY row_number() OVER (PARTITION BY monday, id ORDER BY seen_at DESC NULLS LAST, record_id DESC) = 1
)
GROUP BY ALL
