-- uses: run_scans, decode_catalog_pages
WITH winners AS (
    SELECT id, lot_id, title,
        coalesce(TRY_CAST(regexp_extract(reserve_text, '^[+-]?[0-9]+$') AS BIGINT), 0) AS reserve_price,
        coalesce(TRY_CAST(regexp_extract(deposit_text, '^[+-]?[0-9]+$') AS BIGINT), 0) AS deposit,
        coalesce(COLUMNS('^(deposit_deadline|location_name|office_.*|starts_at|ends_at|status|bid_method)$'), ''),
        coalesce(lot_version, 0) AS lot_version, started_at AS ingested_at
    FROM run_scans AS scan
    JOIN catalog_runs AS run ON run.run_id = scan.run_id
    JOIN scan_pages AS landed ON landed.run_id = scan.run_id AND landed.province_id IS NOT DISTINCT
        FROM scan.province_id
    JOIN decode_catalog_pages AS item ON item.response_id = landed.response_id
    WHERE NOT void AND item.page BETWEEN 1 AND stop_page
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY scan.run_id DESC, input_position DESC, item.page DESC,
        position DESC) = 1
), merged AS (
    SELECT * FROM lots ANTI JOIN winners USING (id) UNION ALL SELECT * FROM winners
)
SELECT * FROM merged WHERE (SELECT count(*) = count(DISTINCT lot_id) FROM merged)
UNION ALL
SELECT * FROM lots WHERE (SELECT count(*) > count(DISTINCT lot_id) FROM merged)
