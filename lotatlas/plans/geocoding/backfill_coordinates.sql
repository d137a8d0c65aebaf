-- uses: decoded_answers, described_details
WITH hits AS (
    SELECT *, trim(regexp_replace(lower(address), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS simple
    FROM decoded_answers WHERE outcome = 'hit' AND trim(address, $white_space) <> ''
), sought AS (
    SELECT detail.*, CASE WHEN NOT located THEN coalesce(first_address, location_name) END AS address,
        trim(regexp_replace(lower(address), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS simple
    FROM described_details AS detail LEFT JOIN lots USING (lot_id)
)
SELECT id, lot_id, coalesce(hits.latitude, sought.latitude) AS latitude,
    coalesce(hits.longitude, sought.longitude) AS longitude,
    CASE
        WHEN located THEN 'stored'
        WHEN hits.address = sought.address THEN 'exact'
        WHEN hits.address IS NOT NULL THEN 'simplified'
        ELSE 'none'
    END AS source
FROM sought LEFT JOIN hits ON hits.simple = sought.simple AND (hits.simple <> '' OR hits.address = sought.address)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY hits.address = sought.address DESC, fetched_at DESC,
    response_id DESC) = 1
