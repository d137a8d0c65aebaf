-- uses: decoded_documents
SELECT response_id, id, lot_id, lot_code, view_count, COLUMNS('^(seller|organizer)_')
FROM decoded_documents
WHERE error IS NULL
