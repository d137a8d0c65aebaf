-- uses: decoded_documents
SELECT response_id, requested_lot_id, error, id, lot_id, lot_code, seller_org, seller_province, organizer_office,
    view_count, assets_json, address, coalesce(trim(address, $white_space), '') <> '' AS eligible
FROM decoded_documents WHERE error IS NULL
UNION ALL BY NAME
SELECT response_id, requested_lot_id, error FROM decoded_documents WHERE error IS NOT NULL
