WITH RECURSIVE cleaned AS (
    SELECT id, regexp_replace(regexp_replace(seller_phone, '[^0-9]', '', 'g'), '^62', '0') AS phone,
        regexp_replace(upper(split_part(seller_name, ',', 1)), '[^\p{L}\p{Nd}]', '', 'g') AS person,
        regexp_replace(upper(seller_org), '[^\p{L}\p{Nd}]', '', 'g') AS organisation
    FROM lot_details
), ties AS (
    SELECT id, min(id) OVER (PARTITION BY phone) AS other FROM cleaned WHERE length(phone) >= 8
    UNION SELECT id, min(id) OVER (PARTITION BY person, organisation) FROM cleaned WHERE person <> ''
        AND organisation <> ''
), reached(id, origin) AS (
    SELECT other, other FROM ties
    UNION
    SELECT other, origin FROM reached JOIN (FROM ties UNION SELECT other, id FROM ties) USING (id)
)
SELECT id AS detail_id, coalesce(min(origin), id) AS desk_id,
    count(DISTINCT lot_id) OVER (PARTITION BY desk_id) AS desk_lots
FROM lot_details LEFT JOIN reached USING (id)
GROUP BY id, lot_id
