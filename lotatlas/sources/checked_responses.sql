-- uses: valid_bodies
-- The distinct responses of all archives with their error. `json` is the body if that is valid.
SELECT responses.*, CASE WHEN valid.response_id IS NOT NULL THEN body END AS json,
    CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'failed' WHEN json IS NULL THEN 'invalid' END AS error
FROM (
    SELECT DISTINCT 'province' AS source, * FROM province_responses
    UNION ALL BY NAME SELECT DISTINCT 'catalog' AS source, * FROM catalog_responses
    UNION ALL BY NAME SELECT DISTINCT 'detail' AS source, * FROM detail_responses
    UNION ALL BY NAME SELECT DISTINCT 'geocode' AS source, * FROM geocode_responses
) AS responses
LEFT JOIN valid_bodies AS valid ON valid.source = responses.source AND valid.response_id = responses.response_id
