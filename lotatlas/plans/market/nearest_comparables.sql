-- uses: described_details
WITH placed AS (
    SELECT lot_id, reserve_price, first_type, latitude, longitude
    FROM lots JOIN described_details USING (lot_id) WHERE newest AND mappable AND reserve_price > 0
), pairs AS (
    SELECT a.lot_id, b.lot_id AS other_lot_id,
        2 * 6371000 * asin(sqrt(least(1,
            sin(radians(a.latitude - b.latitude) / 2) ^ 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ^ 2
        ))) AS distance_m,
        a.reserve_price / b.reserve_price AS price_ratio
    FROM placed AS a JOIN placed AS b ON a.first_type = b.first_type AND a.lot_id <> b.lot_id
        AND abs(a.latitude - b.latitude) < 0.05
)
SELECT lot_id, CAST(row_number() OVER (PARTITION BY lot_id ORDER BY distance_m, other_lot_id) AS INTEGER) AS position,
    other_lot_id, distance_m, price_ratio
FROM pairs
WHERE distance_m <= 5000
QUALIFY position <= 5
