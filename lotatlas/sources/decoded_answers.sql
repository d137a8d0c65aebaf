-- uses: checked_responses
-- Each distinct geocoder response with its outcome and, for a hit, its coordinates.
SELECT response_id, fetched_at, address,
    CASE
        WHEN json IS NULL THEN 'invalid'
        WHEN (json ->> 'status') = 'OK' AND json_array_length(json, 'results') > 0 THEN 'hit'
        ELSE 'miss'
    END AS outcome,
    CASE WHEN outcome = 'hit' THEN CAST(json ->> '$.results[0].geometry.location.lat' AS DOUBLE) END AS latitude,
    CASE WHEN outcome = 'hit' THEN CAST(json ->> '$.results[0].geometry.location.lng' AS DOUBLE) END AS longitude
FROM checked_responses
WHERE source = 'geocode'
