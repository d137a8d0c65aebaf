-- uses: search_matches
SELECT search_id, count(detail_id) AS points
FROM search_requests LEFT JOIN search_matches USING (search_id)
GROUP BY search_id
