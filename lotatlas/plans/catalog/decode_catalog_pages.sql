-- uses: checked_responses
SELECT response_id, CAST(position AS INTEGER) AS position, run_id, page,
    item ->> 'id' AS id, item ->> 'lotId' AS lot_id, item ->> 'namaLot' AS title,
    item ->> 'nilaiLimit' AS reserve_text, item ->> 'uangJaminan' AS deposit_text,
    item ->> 'tanggalBatasJaminan' AS deposit_deadline, item ->> 'namaLokasi' AS location_name,
    item ->> 'unitKerjaId' AS office_id, item ->> 'namaUnitKerja' AS office_name,
    item ->> 'tglMulai' AS starts_at, item ->> 'tglSelesai' AS ends_at, item ->> 'status' AS status,
    item ->> 'caraPenawaran' AS bid_method, CAST(item ->> 'version' AS BIGINT) AS lot_version
FROM (SELECT * FROM checked_responses WHERE source = 'catalog' AND error IS NULL),
    unnest(json_extract(json, '$.data[*]')) WITH ORDINALITY AS items(item, position)
