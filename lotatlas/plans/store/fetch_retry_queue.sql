-- uses: checked_responses
WITH numbered AS (
    SELECT *, list_sort(list_distinct(categories)) AS category_set,
        len(categories) > list_count(categories) AS has_null_category,
        http_status IS NULL OR http_status = 429 OR http_status BETWEEN 500 AND 599 AS transient
    FROM checked_responses
    WHERE source <> 'geocode'
), judged AS (
    SELECT *, row_number() OVER backwards AS age, bool_and(transient) OVER backwards AS is_attempt
    FROM numbered
    WINDOW backwards AS (
        PARTITION BY source, run_id, province_id, page, category_set, has_null_category, requested_lot_id
        ORDER BY fetched_at DESC, response_id DESC
    )
), counted AS (
    SELECT *, count(*) FILTER (is_attempt) OVER (
        PARTITION BY source, run_id, province_id, page, category_set, has_null_category, requested_lot_id
    ) AS attempts
    FROM judged
)
SELECT source, response_id, run_id, province_id, page, requested_lot_id, attempts,
    CASE WHEN attempts > 4 THEN 'exhausted' WHEN attempts > 0 THEN 'retry' WHEN error = 'failed' THEN 'refused'
        ELSE 'invalid'
    END AS verdict,
    CASE WHEN attempts BETWEEN 1 AND 4 THEN fetched_at + to_seconds(2 * attempts) END AS retry_at
FROM counted
WHERE age = 1 AND error IS NOT NULL
