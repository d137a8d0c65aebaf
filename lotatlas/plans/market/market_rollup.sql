-- uses: described_details
SELECT ['city', 'province', 'all'][grouping(province) + grouping(city) + 1] AS level, province, city, count(*) AS lots,
    count(DISTINCT nullif(seller, '')) AS sellers,
    CAST(sum(greatest(reserve_price, 0)) AS DECIMAL(38, 0)) AS total_reserve,
    count(*) FILTER (state = 'TERJUAL') AS sold,
    sold / nullif(count(*) FILTER (state IN ('TERJUAL', 'TIDAK LAKU')), 0) AS sale_rate
FROM (
    SELECT coalesce(upper(trim(seller_province, $white_space)), '') AS province,
        coalesce(upper(trim(seller_city, $white_space)), '') AS city,
        upper(trim(seller_org, $white_space)) AS seller, upper(trim(status, $white_space)) AS state, reserve_price
    FROM lots LEFT JOIN (FROM described_details WHERE newest) USING (lot_id)
)
GROUP BY ROLLUP (province, city)
HAVING count(*) > 0
