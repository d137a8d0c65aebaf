-- uses: checked_responses
SELECT node.source, node.place AS path, count(DISTINCT response_id) AS responses,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (FROM json_nodes ANTI JOIN payload_rules USING (source, place)) AS node
JOIN checked_responses USING (source, response_id)
JOIN payload_rules AS owner ON owner.source = node.source AND owner.place = regexp_replace(node.place, '\.\w+$', '')
WHERE error IS NULL
GROUP BY ALL
