-- uses: flatten_lot_assets
WITH held AS (
    SELECT DISTINCT lot_id,
        regexp_replace(upper(coalesce(deed_type, '')), '[^A-Z0-9]', '', 'g') || '/'
        || regexp_replace(upper(deed_number), '[^A-Z0-9]', '', 'g') AS deed
    FROM flatten_lot_assets
    WHERE regexp_matches(deed_number, '[1-9]') AND detail_id IN (SELECT id FROM described_details WHERE newest)
)
SELECT deeds, lot_id, row_number() OVER offers AS offer, lag(lot_id) OVER offers AS earlier_lot_id,
    lag(status) OVER offers AS earlier_status, first_day - lag(first_day) OVER offers AS days_between,
    reserve_price, 1 - reserve_price / lag(reserve_price) OVER offers AS discount
FROM (SELECT *, TRY_CAST(regexp_extract(starts_at, '^\d{4}-\d\d-\d\d') AS DATE) AS first_day FROM lots)
JOIN (SELECT lot_id, string_agg(deed, ',' ORDER BY deed) AS deeds FROM held GROUP BY lot_id) USING (lot_id)
WHERE first_day IS NOT NULL AND reserve_price > 0
WINDOW offers AS (PARTITION BY deeds ORDER BY first_day, lot_id)
QUALIFY offer > 1
