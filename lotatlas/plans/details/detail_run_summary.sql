-- uses: details_after_runs
SELECT run.mode, worklist, saved, worklist - saved AS failed, charged AS geocoded,
    (SELECT coalesce(max(used), 0) FROM geocode_ledger WHERE usage_month = '2026-06') + charged AS used_after,
    inserted, erased
FROM unnest(['pending', 'all']) AS run(mode), LATERAL (
    SELECT count(*) AS worklist, count(id) AS saved, count(*) FILTER (geocoded) AS charged
    FROM detail_turns AS turn WHERE turn.mode = run.mode
), LATERAL (
    SELECT count(*) FILTER (earlier.id IS NULL) AS inserted,
        count(*) FILTER (earlier.latitude + earlier.longitude IS NOT NULL AND later.latitude IS NULL) AS erased
    FROM details_after_runs AS later LEFT JOIN lot_details AS earlier ON earlier.id = later.id
        WHERE later.mode = run.mode
)
