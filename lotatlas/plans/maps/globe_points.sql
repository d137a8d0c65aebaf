-- The details of stored lots that lie on the globe, with their Web Mercator position from 0 to 1.
SELECT lot_details.id AS detail_id, lot_id, office_id, reserve_price, latitude, longitude,
    (longitude + 180) / 360 AS x,
    (1 - ln(tan(pi() / 4 + radians(greatest(-85.0511, least(85.0511, latitude))) / 2)) / pi()) / 2 AS y
FROM lot_details JOIN lots USING (lot_id)
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
