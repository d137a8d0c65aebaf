-- uses: decoded_answers, described_details
SELECT *, row_number() OVER (ORDER BY lots DESC, attempts, address) AS position, (position + 999) // 1000 AS batch
FROM (
    SELECT address, count(DISTINCT lot_id) AS lots, count(DISTINCT response_id) AS attempts
    FROM (
        SELECT lot_id, coalesce(first_address, location_name) AS address
        FROM described_details JOIN lots USING (lot_id) WHERE NOT located
    ) LEFT JOIN decoded_answers USING (address)
    WHERE trim(address, $white_space) <> ''
    GROUP BY address
    HAVING count(latitude) = 0
)
