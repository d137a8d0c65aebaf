-- uses: run_scans
SELECT scan.run_id, scan.province_id, max(input_position) AS input_position, count(*) AS times, page, response_id
FROM run_scans AS scan
JOIN scan_pages AS landed ON landed.run_id = scan.run_id AND landed.province_id IS NOT DISTINCT FROM scan.province_id
WHERE NOT void AND page BETWEEN 1 AND stop_page
GROUP BY ALL
