-- uses: scan_pages
-- The first page of each scan that is missing or stops it.
SELECT scan.run_id, scan.province_id, CAST(number AS INTEGER) AS stop_page, coalesce(reason, 'missing') AS stop_reason
FROM (
    SELECT run_id, province_id, unnest(generate_series(1, count(*) + 1)) AS number FROM scan_pages GROUP BY run_id,
        province_id
) AS scan
LEFT JOIN scan_pages AS landed
    ON landed.run_id = scan.run_id AND landed.province_id IS NOT DISTINCT FROM scan.province_id AND page = number
WHERE page IS NULL OR reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY scan.run_id, scan.province_id ORDER BY number) = 1
