-- uses: checked_responses
SELECT CAST(position AS INTEGER) AS position, entry ->> 'id' AS province_id, entry ->> 'nama' AS name,
    coalesce(entry ->> 'code', '') AS code, entry ->> 'fullCode' AS full_code
FROM (
    SELECT json FROM checked_responses WHERE source = 'province' AND error IS NULL
    ORDER BY fetched_at DESC, response_id DESC LIMIT 1
), unnest(json_extract(json, '$.data[*]')) WITH ORDINALITY AS entries(entry, position)
