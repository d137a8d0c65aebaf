-- uses: decode_detail_documents
SELECT response_id, id, address, eligible FROM decode_detail_documents WHERE error IS NULL
