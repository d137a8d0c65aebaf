-- uses: decoded_documents, geocode_lookup
WITH winners AS (
    SELECT id, lot_id, lot_code, view_count, COLUMNS('^(seller|organizer)_'), assets_json, latitude, longitude,
        document.fetched_at
    FROM decoded_documents AS document
    LEFT JOIN geocode_lookup AS known ON known.address = document.address AND trim(known.address, $white_space) <> ''
    WHERE error IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY document.fetched_at DESC, response_id DESC) = 1
)
SELECT * FROM lot_details ANTI JOIN winners USING (id)
UNION ALL
SELECT * FROM winners
