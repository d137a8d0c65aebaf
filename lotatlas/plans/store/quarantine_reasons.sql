-- uses: checked_responses
-- The quarantined responses without their free-text problem.
SELECT source, response_id, fetched_at,
    CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status >= 400 THEN 'http_error'
        WHEN json_valid(body) THEN 'schema'
        ELSE 'not_json'
    END AS reason
FROM checked_responses
WHERE error IS NOT NULL
