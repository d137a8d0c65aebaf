-- uses: checked_responses
WITH lists AS (
    SELECT run_id, CASE WHEN error IS NULL THEN json_extract(json, '$.data[*]') END AS entries
    FROM checked_responses WHERE source = 'province'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC, response_id DESC) = 1
), inputs AS (
    SELECT run_id, CAST(position AS INTEGER) AS position, input, entries, trim(input, $white_space) AS typed,
        [entry ->> 'id' FOR entry IN entries IF contains(upper(entry ->> 'nama'), upper(typed))] AS ids
    FROM catalog_runs LEFT JOIN lists USING (run_id), unnest(provinces) WITH ORDINALITY AS named(input, position)
)
SELECT run_id, position, input,
    CASE
        WHEN entries IS NULL THEN 'no_list'
        WHEN contains(typed, '-') AND strlen(typed) > 30 THEN 'passthrough'
        WHEN len(ids) = 0 THEN 'unmatched'
        WHEN len(ids) = 1 THEN 'resolved'
        ELSE 'ambiguous'
    END AS outcome,
    CASE outcome WHEN 'passthrough' THEN typed WHEN 'resolved' THEN ids[1] END AS province_id,
    CASE WHEN outcome NOT IN ('no_list', 'passthrough') THEN len(ids) END AS matches
FROM inputs
