-- uses: described_details
SELECT office AS office_id, CAST(row_number()
    OVER (PARTITION BY office ORDER BY count(*) DESC, seller) AS INTEGER) AS position,
    seller, count(*) AS lots, count(*) / sum(count(*)) OVER (PARTITION BY office) AS share,
    CAST(sum(greatest(reserve_price, 0)) AS DECIMAL(38, 0)) AS total_reserve
FROM (
    SELECT coalesce(office_id, '') AS office,
        trim(regexp_replace(upper(seller_org), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS seller, reserve_price
    FROM lots JOIN described_details USING (lot_id) WHERE newest AND seller <> ''
)
GROUP BY office, seller
QUALIFY position <= 5
