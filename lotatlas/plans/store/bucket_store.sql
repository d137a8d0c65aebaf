-- uses: located_points, pending_lots
SELECT 'lots' AS label, count(*) AS n FROM lots
UNION ALL SELECT 'lot_details', count(*) FROM lot_details
UNION ALL SELECT 'points', count(*) FROM located_points
UNION ALL SELECT 'pending', count(*) FROM pending_lots
