-- uses: scan_ends
SELECT scan.run_id, scan.province_id, page, response_id
FROM scan_ends AS scan
JOIN scan_pages AS landed ON landed.run_id = scan.run_id AND landed.province_id IS NOT DISTINCT FROM scan.province_id
WHERE page BETWEEN 1 AND stop_page
