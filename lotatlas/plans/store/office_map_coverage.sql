-- uses: described_details
SELECT coalesce(office_id, '') AS office_id, count(*) AS lots, count(*) FILTER (has_detail) AS detailed,
    count(*) FILTER (on_map) AS located, avg(CAST(on_map AS INTEGER)) AS located_share,
    CAST(sum(if(on_map, 0, greatest(reserve_price, 0))) AS DECIMAL(38, 0)) AS hidden_reserve
FROM (
    SELECT *, lot_id IN (SELECT lot_id FROM lot_details) AS has_detail,
        lot_id IN (SELECT lot_id FROM described_details WHERE located) AS on_map
    FROM lots
)
GROUP BY ALL
