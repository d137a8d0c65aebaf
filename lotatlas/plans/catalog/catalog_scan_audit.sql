-- uses: scan_ends, decode_catalog_pages
SELECT scan.run_id, scan.province_id, stop_page, stop_reason, count(id) AS records, count(DISTINCT id) AS distinct_ids,
    max(total_items) FILTER (landed.page = 1) AS announced,
    count(DISTINCT landed.page) FILTER (landed.page > stop_page) AS surplus_pages
FROM scan_ends AS scan
JOIN scan_pages AS landed ON landed.run_id = scan.run_id AND landed.province_id IS NOT DISTINCT FROM scan.province_id
LEFT JOIN decode_catalog_pages AS item ON item.response_id = landed.response_id AND item.page BETWEEN 1 AND stop_page
GROUP BY ALL
