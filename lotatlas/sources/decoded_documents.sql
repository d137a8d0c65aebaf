-- uses: checked_responses
-- Each distinct detail response with its document in stored form, which has meaning only without an error.
SELECT response_id, fetched_at, requested_lot_id, error, doc,
    doc ->> 'id' AS id,
    doc ->> 'lotId' AS lot_id,
    coalesce(doc ->> 'kodeLot', '') AS lot_code,
    coalesce(CAST(doc ->> 'views' AS BIGINT), 0) AS view_count,
    coalesce(doc ->> '$.content.seller.namaPenjual', '') AS seller_name,
    coalesce(doc ->> '$.content.seller.namaOrganisasiPenjual', '') AS seller_org,
    coalesce(doc ->> '$.content.seller.nomorTelepon', '') AS seller_phone,
    coalesce(doc ->> '$.content.seller.alamat', '') AS seller_address,
    coalesce(doc ->> '$.content.seller.namaKota', '') AS seller_city,
    coalesce(doc ->> '$.content.seller.namaProvinsi', '') AS seller_province,
    coalesce(doc ->> '$.content.organizer.namaUnitKerja', '') AS organizer_office,
    coalesce(doc ->> '$.content.organizer.namaBank', '') AS organizer_bank,
    coalesce(doc ->> '$.content.organizer.nomorTelepon', '') AS organizer_phone,
    coalesce(doc ->> '$.content.organizer.alamat', '') AS organizer_address,
    CASE
        WHEN (doc ->> 'content') IS NULL THEN '[]'
        WHEN (doc ->> '$.content.barangs') IS NULL THEN 'null'
        ELSE CAST(to_json(from_json(doc -> '$.content.barangs', '[{
            "id": "VARCHAR", "nama": "VARCHAR", "buktiKepemilikan": "VARCHAR", "buktiKepemilikanNo": "VARCHAR",
            "alamat": "VARCHAR", "luas": "VARCHAR", "stnk": "VARCHAR", "nomorRangka": "VARCHAR", "nopol": "VARCHAR",
            "tahun": "VARCHAR", "warna": "VARCHAR",
            "jenisBarang": {"id": "VARCHAR", "nama": "VARCHAR"}, "jenisObjek": {"id": "VARCHAR", "nama": "VARCHAR"}
        }]')) AS VARCHAR)
    END AS assets_json,
    coalesce(doc ->> '$.content.barangs[0].alamat', doc ->> 'namaLokasi') AS address
FROM (SELECT * EXCLUDE (address), CASE WHEN error IS NULL THEN json -> 'data' END AS doc FROM checked_responses)
WHERE source = 'detail'
