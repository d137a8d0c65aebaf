-- Every fetch of the four fetchers once.
SELECT DISTINCT *, http_status IS NULL OR http_status >= 400 AS has_failed
FROM (
    SELECT 'catalog' AS source, response_id, fetched_at, http_status FROM catalog_responses
    UNION ALL SELECT 'detail', response_id, fetched_at, http_status FROM detail_responses
    UNION ALL SELECT 'geocode', response_id, fetched_at, http_status FROM geocode_responses
    UNION ALL SELECT 'crawl', page_id, fetched_at, http_status FROM crawl_pages
)
