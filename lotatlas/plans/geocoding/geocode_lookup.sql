-- uses: decoded_answers
SELECT address, outcome, latitude, longitude, fetched_at, count(*) OVER (PARTITION BY address) AS responses
FROM decoded_answers
QUALIFY row_number() OVER (PARTITION BY address ORDER BY fetched_at DESC, response_id DESC) = 1
