-- uses: described_details
-- One row per located detail of a lot.
SELECT detail.id AS detail_id, seller_province, seller_city, lot_id, title, reserve_price, status,
    coalesce(first_address, location_name) AS address, latitude AS lat, longitude AS lng
FROM lots JOIN described_details AS detail USING (lot_id)
WHERE located
