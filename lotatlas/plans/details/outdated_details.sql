SELECT *, row_number() OVER (ORDER BY changed_at, lot_id) AS position
FROM (
    SELECT lot_id, lot_version, min(seen_at) AS changed_at
    FROM (
        SELECT lot_id, lot_version, seen_at FROM catalog_feed
        UNION ALL SELECT lot_id, lot_version, ingested_at FROM lots
    )
    GROUP BY lot_id, lot_version
    QUALIFY lot_version = max(lot_version) OVER (PARTITION BY lot_id)
)
JOIN (SELECT lot_id, max(ingested_at) AS detail_ingested_at FROM lot_details GROUP BY lot_id) USING (lot_id)
WHERE changed_at > detail_ingested_at
