SELECT 'rows' AS metric, 1 AS position, 'lots' AS label, count(*) AS n FROM lots
UNION ALL
SELECT 'rows', 2, 'lot_details', count(*) FROM lot_details
UNION ALL
SELECT 'status', CAST(row_number() OVER (ORDER BY count(*) DESC, status NULLS LAST) AS INTEGER), status, count(*)
FROM lots GROUP BY status
