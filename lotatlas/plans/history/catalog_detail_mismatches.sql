-- uses: decoded_documents, feed_records
SELECT response_id, document.lot_id, record_id,
    coalesce(TRY_CAST(regexp_extract(doc ->> 'nilaiLimit', '^[+-]?[0-9]+$') AS BIGINT), 0) AS detail_price,
    reserve_price AS catalog_price,
    CASE
        WHEN record_id IS NULL THEN 'unseen'
        WHEN coalesce(doc ->> 'status', '') = coalesce(status, '')
            THEN if(detail_price = catalog_price, 'equal', 'price')
        ELSE if(detail_price = catalog_price, 'status', 'both')
    END AS verdict
FROM decoded_documents AS document LEFT JOIN feed_records AS feed ON feed.lot_id = document.lot_id
    AND seen_at <= fetched_at
WHERE error IS NULL
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY seen_at DESC, record_id DESC) = 1
