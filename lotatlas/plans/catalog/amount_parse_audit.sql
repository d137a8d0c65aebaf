-- uses: feed_records
SELECT coalesce(office_id, '') AS office_id, field,
    CASE
        WHEN regexp_full_match(text, '[+-]?[0-9]+')
            THEN coalesce(['negative', 'zero', 'positive'][sign(TRY_CAST(text AS BIGINT)) + 2], 'overflow')
        WHEN trim(text, $white_space) = '' THEN 'blank'
        WHEN regexp_full_match(trim(text, $white_space), '[+-]?[0-9]+') THEN 'padded'
        ELSE 'other'
    END AS form,
    count(*) AS records, count(DISTINCT id) AS lots, arg_min(text, record_id) AS example
FROM (
    SELECT record_id, id, office_id, 'reserve' AS field, reserve_text AS text FROM feed_records
    UNION ALL SELECT record_id, id, office_id, 'deposit', deposit_text FROM feed_records
)
GROUP BY ALL
