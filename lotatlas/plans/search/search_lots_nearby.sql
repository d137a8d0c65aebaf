-- uses: map_points
SELECT *,
    2 * 6371000 * asin(sqrt(least(1,
        sin(radians(lat + 6.2088) / 2) ^ 2
        + cos(radians(lat)) * cos(radians(-6.2088)) * sin(radians(lng - 106.8456) / 2) ^ 2
    ))) AS distance_m
FROM (FROM map_points WHERE abs(lat) <= 90 AND abs(lng) <= 180)
WHERE distance_m <= 25000
