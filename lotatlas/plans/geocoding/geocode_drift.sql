-- uses: decoded_answers
SELECT response_id, address, lag(response_id) OVER hits AS previous_response_id,
    2 * 6371000 * asin(sqrt(
        sin(radians(latitude - lag(latitude) OVER hits) / 2) ^ 2
        + cos(radians(latitude)) * cos(radians(lag(latitude) OVER hits))
        * sin(radians(longitude - lag(longitude) OVER hits) / 2) ^ 2
    )) AS moved_m
FROM decoded_answers
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
WINDOW hits AS (PARTITION BY address ORDER BY fetched_at, response_id)
QUALIFY moved_m > 100
