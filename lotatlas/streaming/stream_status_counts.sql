-- uses: stream_lot_upserts
SELECT coalesce(office_id, '') AS office_id, coalesce(status, '') AS status, count(*) AS lots,
    CAST(sum(greatest(reserve_price, 0)) AS DECIMAL(38, 0)) AS total_reserve
FROM stream_lot_upserts
GROUP BY ALL
