-- uses: search_matches
SELECT search_id, facet, coalesce(value, '') AS value, count(lot_id) AS points, count(DISTINCT lot_id) AS lots
FROM (
    SELECT search_id, 'total' AS facet, '' AS value,
        lot_id FROM search_requests LEFT JOIN search_matches USING (search_id)
    UNION ALL SELECT search_id, 'province', seller_province, lot_id FROM search_matches
    UNION ALL SELECT search_id, 'city', seller_city, lot_id FROM search_matches
    UNION ALL SELECT search_id, 'status', status, lot_id FROM search_matches
)
GROUP BY ALL
