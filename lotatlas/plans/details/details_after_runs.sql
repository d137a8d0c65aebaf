-- uses: detail_turns
-- Per mode of detail_turns, lot_details as that run leaves it.
SELECT * EXCLUDE (position) FROM (
    SELECT mode, 0 AS position, lot_details.*
    FROM lot_details, unnest(['all', 'pending', 'merged', 'refreshed']) AS modes(mode)
    UNION ALL BY NAME
    SELECT mode, position, id, lot_id, lot_code, view_count, COLUMNS('^(seller|organizer)_'), assets_json,
        CASE WHEN geocoded THEN latitude END AS latitude, CASE WHEN geocoded THEN longitude END AS longitude,
        TIMESTAMP '2026-06-30 23:00:00' AS ingested_at
    FROM detail_turns WHERE id IS NOT NULL
)
QUALIFY position = max(position) OVER (PARTITION BY mode, id)
