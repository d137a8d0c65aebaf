-- uses: flatten_lot_assets
SELECT coalesce(upper(trim(location_name, $white_space)), '') AS city, coalesce(first_type, '') AS asset_type,
    count(*) AS lots,
    quantile_cont(reserve_price / area, 0.25) AS p25, quantile_cont(reserve_price / area, 0.5) AS p50,
    quantile_cont(reserve_price / area, 0.75) AS p75
FROM lots
JOIN described_details AS detail USING (lot_id)
JOIN (SELECT detail_id, sum(area_m2) AS area FROM flatten_lot_assets GROUP BY ALL HAVING count(area_m2) = count(*))
    ON detail_id = detail.id
WHERE newest AND reserve_price > 0
GROUP BY ALL
