-- uses: flatten_lot_assets
WITH RECURSIVE deeds AS (
    SELECT DISTINCT lot_id, regexp_replace(upper(coalesce(deed_type, '')), '[^A-Z0-9]', '', 'g') AS kind,
        regexp_replace(upper(deed_number), '[^A-Z0-9]', '', 'g') AS number
    FROM flatten_lot_assets SEMI JOIN lots USING (lot_id) WHERE regexp_matches(deed_number, '[1-9]')
), reached(lot_id, origin) AS (
    SELECT lot_id, lot_id FROM lots
    UNION
    SELECT b.lot_id, origin FROM reached JOIN deeds AS a USING (lot_id) JOIN deeds AS b USING (kind, number)
)
SELECT lot_id, min(origin) AS group_id, count(*) AS group_size FROM reached GROUP BY lot_id
