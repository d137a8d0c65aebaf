-- uses: flatten_lot_assets
WITH times AS (
    SELECT id, list_transform(
        [trim(written, $white_space) FOR written IN [deposit_deadline, starts_at, ends_at]],
        lambda text: CASE
            WHEN regexp_full_match(text, '\d\d/\d\d/20\d\d') THEN try_strptime(text, '%d/%m/%Y') - INTERVAL 7 HOUR
            WHEN text[12:13] > '23' THEN NULL
            WHEN regexp_full_match(text, '20\d\d-\d\d-\d\d \d\d:\d\d:[0-5]\d')
                THEN try_cast(text AS TIMESTAMP) - INTERVAL 7 HOUR
            WHEN regexp_full_match(text, '20\d\d-\d\d-\d\dT\d\d:\d\d:[0-5]\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
                THEN try_cast(text[:19] AS TIMESTAMP) - to_minutes(coalesce(
                    60 * try_cast(text[20:22] AS INTEGER) + try_cast(text[20] || text[24:25] AS INTEGER), 0
                ))
        END
    ) AS moments
    FROM lots
), areas AS (
    SELECT detail_id, sum(area_m2) AS area_m2 FROM flatten_lot_assets GROUP BY ALL
    HAVING count(flatten_lot_assets.area_m2) = count(*)
)
SELECT lots.id, lots.lot_id, office_id, nullif(upper(trim(status, $white_space)), '') AS status,
    CASE WHEN reserve_price > 0 THEN reserve_price END AS reserve_price,
    moments[1] AS deposit_due, moments[2] AS starts, moments[3] AS ends,
    detail.id AS detail_id, len(assets) AS assets, first_type AS asset_type, area_m2,
    CASE WHEN mappable THEN latitude END AS lat, CASE WHEN mappable THEN longitude END AS lng
FROM lots
JOIN times ON times.id = lots.id
LEFT JOIN described_details AS detail ON detail.lot_id = lots.lot_id AND newest
LEFT JOIN areas ON areas.detail_id = detail.id
