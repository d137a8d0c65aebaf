-- uses: decoded_documents, geocode_lookup
-- Per requested lot, its latest document and the coordinates that it would get without a budget.
SELECT document.* EXCLUDE (doc), latitude, longitude
FROM decoded_documents AS document
LEFT JOIN geocode_lookup AS known ON known.address = document.address AND trim(known.address, $white_space) <> ''
QUALIFY row_number() OVER (PARTITION BY requested_lot_id ORDER BY document.fetched_at DESC, response_id DESC) = 1
