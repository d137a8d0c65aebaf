-- uses: globe_points
SELECT detail_id, lot_id, office_id,
    2 * 6371 * asin(sqrt(least(1,
        sin(radians(latitude - lat) / 2) ^ 2 + cos(radians(latitude)) * cos(radians(lat))
        * sin(radians(longitude - lng) / 2) ^ 2
    ))) AS distance_km,
    n >= 5 AND distance_km > 200 AS misplaced
FROM globe_points
JOIN (SELECT office_id, count(*) AS n, median(latitude) AS lat, median(longitude) AS lng FROM globe_points GROUP BY ALL)
    USING (office_id)
WHERE trim(office_id, $white_space) <> ''
