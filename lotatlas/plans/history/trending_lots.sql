-- uses: decoded_documents
SELECT office_id, CAST(row_number() OVER (PARTITION BY office_id ORDER BY gained / elapsed DESC,
    lot_id) AS INTEGER) AS position,
    lot_id, gained, gained / elapsed AS views_per_day
FROM (
    SELECT lot_id, coalesce(last(doc ->> 'unitKerjaId' ORDER BY fetched_at, response_id), '') AS office_id,
        last(view_count ORDER BY fetched_at, response_id) - first(view_count ORDER BY fetched_at,
        response_id) AS gained,
        (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 86400e6 AS elapsed
    FROM decoded_documents WHERE (doc ->> 'views') IS NOT NULL
    GROUP BY lot_id
)
WHERE gained > 0 AND elapsed >= 1
QUALIFY position <= 20
