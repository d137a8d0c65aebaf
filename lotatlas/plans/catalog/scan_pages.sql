-- uses: checked_responses
-- The latest response for each page of each scan, and the reason for which it would stop the scan.
SELECT run_id, province_id, page, response_id,
    CASE WHEN error IS NULL THEN CAST(json ->> 'totalItem' AS BIGINT) END AS total_items,
    CASE
        WHEN error IS NOT NULL THEN error
        WHEN page >= coalesce(CAST(json ->> 'totalPage' AS BIGINT), 1) THEN 'last_page'
        WHEN json_array_length(json, 'data') = 0 THEN 'empty'
        WHEN max_pages > 0 AND page >= max_pages THEN 'max_pages'
    END AS reason
FROM checked_responses AS response JOIN catalog_runs AS run USING (run_id)
WHERE source = 'catalog' AND list_sort(list_distinct(response.categories)) = list_sort(list_distinct(run.categories))
QUALIFY row_number() OVER (PARTITION BY run_id, province_id, page ORDER BY fetched_at DESC, response_id DESC) = 1
