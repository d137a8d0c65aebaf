SELECT coalesce(office_id, '') AS office_id, CAST(moment AS DATE) AS auction_day, count(*) AS open_lots,
    count(*) FILTER (moment = first_day) AS opening, count(*) FILTER (moment = final_day) AS closing,
    CAST(sum(greatest(reserve_price, 0)) AS DECIMAL(38, 0)) AS open_reserve
FROM (
    SELECT *, TRY_CAST(regexp_extract(starts_at, '^\d{4}-\d\d-\d\d') AS DATE) AS first_day,
        TRY_CAST(regexp_extract(ends_at, '^\d{4}-\d\d-\d\d') AS DATE) AS final_day
    FROM lots
)
JOIN generate_series(TIMESTAMP '2026-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) AS calendar(moment)
    ON moment BETWEEN first_day AND final_day
GROUP BY ALL
