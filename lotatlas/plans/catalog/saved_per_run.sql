-- uses: union_provinces, decode_catalog_pages
-- The report of each run without the free text of its fault.
SELECT run_id, CAST(coalesce(sum(times), 0) AS BIGINT) AS records, void
FROM (SELECT DISTINCT run_id, void FROM run_scans)
LEFT JOIN (SELECT run_id, times FROM union_provinces JOIN decode_catalog_pages USING (run_id, response_id))
    USING (run_id)
GROUP BY ALL
