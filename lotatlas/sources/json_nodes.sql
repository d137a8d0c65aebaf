-- Every value of every well-formed body, with its path. List indexes are written [] in `place`.
SELECT source, response_id, node.fullkey AS path,
    regexp_replace(replace(node.fullkey, '"', ''), '\[\d+\]', '[]', 'g') AS place,
    node.type, node.atom
FROM (
    SELECT DISTINCT 'province' AS source, response_id, body FROM province_responses
    UNION ALL SELECT DISTINCT 'catalog', response_id, body FROM catalog_responses
    UNION ALL SELECT DISTINCT 'detail', response_id, body FROM detail_responses
    UNION ALL SELECT DISTINCT 'geocode', response_id, body FROM geocode_responses
), json_tree(CASE WHEN json_valid(body) THEN body END) AS node
