-- uses: detail_turns
SELECT listed_lot_id AS lot_id, position, address,
    used + count(*) FILTER (geocoded) OVER (ORDER BY position) - CAST(geocoded AS INTEGER) AS used_before,
    CASE
        WHEN response_id IS NULL THEN 'missing'
        WHEN error IS NOT NULL THEN error
        WHEN coalesce(trim(address, $white_space), '') = '' THEN 'no_address'
        WHEN used_before >= 1000 THEN 'over_budget'
        WHEN geocoded THEN 'geocoded'
        ELSE 'miss'
    END AS outcome
FROM detail_turns
WHERE mode = 'pending'
