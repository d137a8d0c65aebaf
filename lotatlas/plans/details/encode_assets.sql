-- uses: decoded_documents
SELECT response_id, id, assets_json FROM decoded_documents WHERE error IS NULL
