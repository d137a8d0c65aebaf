-- uses: json_nodes, payload_rules
-- The responses whose body has no value of a wrong type and no object that lacks a required key.
SELECT source, response_id FROM json_nodes
EXCEPT
SELECT source, response_id
FROM json_nodes JOIN payload_rules USING (source, place)
WHERE NOT CASE
    WHEN type = 'NULL' THEN NOT required
    WHEN kind = 'U32' THEN type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(atom AS HUGEINT) BETWEEN 0 AND 4294967295
    WHEN kind = 'NUMBER' THEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    ELSE type = kind
END
EXCEPT
SELECT source, response_id
FROM (
    SELECT node.source, response_id, path || substr(rule.place, length(parent) + 1) AS path
    FROM json_nodes AS node JOIN payload_rules AS rule ON node.source = rule.source AND node.place = rule.parent
    WHERE type = 'OBJECT' AND required
) ANTI JOIN json_nodes USING (source, response_id, path)
