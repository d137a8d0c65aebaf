-- uses: described_details
SELECT listing_id, lot_id, code, listing_price, reserve_price,
    CASE
        WHEN lot_id IS NULL THEN 'only_crawled'
        WHEN listing_id IS NULL THEN 'only_api'
        WHEN listing_price IS NULL OR reserve_price <= 0 THEN 'no_price'
        WHEN listing_price = reserve_price THEN 'same_price'
        ELSE 'other_price'
    END AS verdict
FROM (
    SELECT id AS listing_id, nullif(upper(trim(auction_code, $white_space)), '') AS code,
        CASE WHEN regexp_full_match(price, '[0-9]{1,18}(,[0-9]+)?')
            THEN CAST(split_part(price, ',', 1) AS BIGINT) END AS listing_price
    FROM listings
) FULL JOIN (
    SELECT lot_id, reserve_price, nullif(upper(trim(lot_code, $white_space)), '') AS code
    FROM lots JOIN described_details USING (lot_id) WHERE newest
) USING (code)
