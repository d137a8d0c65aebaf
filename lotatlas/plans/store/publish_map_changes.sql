-- uses: details_after_runs
WITH paired AS (
    SELECT 'old' AS side, lot, detail FROM lots AS lot JOIN lot_details AS detail ON lot.lot_id = detail.lot_id
    UNION ALL
    SELECT 'new', lot, detail
    FROM ingest_catalog AS lot
    JOIN (SELECT * EXCLUDE (mode) FROM details_after_runs WHERE mode = 'refreshed') AS detail
        ON lot.lot_id = detail.lot_id
), points AS MATERIALIZED (
    SELECT side, lot.id, detail.id AS detail_id, lot.lot_id, lot.title, lot.reserve_price, lot.status,
        coalesce(if(json_valid(detail.assets_json), detail.assets_json, NULL) ->> '$[0].alamat', lot.location_name)
            AS address,
        detail.latitude AS lat, detail.longitude AS lng
    FROM paired WHERE detail.latitude IS NOT NULL AND detail.longitude IS NOT NULL
), earlier AS (SELECT * EXCLUDE (side) FROM points WHERE side = 'old'),
later AS (SELECT * EXCLUDE (side) FROM points WHERE side = 'new')
SELECT id, detail_id, 'added' AS change, '' AS changed_columns, * EXCLUDE (id, detail_id)
FROM later ANTI JOIN earlier USING (id, detail_id)
UNION ALL
SELECT id, detail_id, 'removed', '', * EXCLUDE (id, detail_id) FROM earlier ANTI JOIN later USING (id, detail_id)
UNION ALL
SELECT id, detail_id, 'changed', concat_ws(',',
    if(earlier.lot_id IS DISTINCT FROM later.lot_id, 'lot_id', NULL),
    if(earlier.title IS DISTINCT FROM later.title, 'title', NULL),
    if(earlier.reserve_price IS DISTINCT FROM later.reserve_price, 'reserve_price', NULL),
    if(earlier.status IS DISTINCT FROM later.status, 'status', NULL),
    if(earlier.address IS DISTINCT FROM later.address, 'address', NULL),
    if(earlier.lat IS DISTINCT FROM later.lat, 'lat', NULL),
    if(earlier.lng IS DISTINCT FROM later.lng, 'lng', NULL)
) AS differing, later.* EXCLUDE (id, detail_id)
FROM later JOIN earlier USING (id, detail_id) WHERE differing <> ''
