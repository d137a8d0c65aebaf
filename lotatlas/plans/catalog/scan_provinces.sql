-- uses: checked_responses
SELECT response_id, run_id, CAST(position AS INTEGER) AS position, entry ->> 'id' AS province_id,
    entry ->> 'nama' AS name, coalesce(entry ->> 'code', '') AS code, entry ->> 'fullCode' AS full_code
FROM (SELECT response_id, run_id, json FROM checked_responses WHERE source = 'province' AND error IS NULL),
    unnest(json_extract(json, '$.data[*]')) WITH ORDINALITY AS entries(entry, position)
