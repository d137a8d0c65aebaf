-- uses: feed_records, described_details
SELECT search_id, lot_id, record_id, seen_at, reserve_price
FROM feed_records JOIN described_details USING (lot_id) JOIN search_requests
    ON coalesce(list_bool_or([contains(lower(title), lower(keyword)) FOR keyword IN keywords]), true)
    AND (min_price IS NULL OR reserve_price >= min_price)
    AND (max_price IS NULL OR reserve_price <= max_price)
    AND (coalesce(province, '') = '' OR seller_province = province)
    AND (coalesce(city, '') = '' OR seller_city = city)
WHERE located
QUALIFY row_number() OVER (PARTITION BY search_id, lot_id ORDER BY record_id) = 1
