-- The declared places of each payload, their JSON type, and whether they are required.
SELECT source, parent, parent || CASE WHEN key IN ('!', '[]!') THEN '' ELSE '.' END || rtrim(key, '!') AS place, kind,
    ends_with(key, '!') AS required
FROM (VALUES
    (['province', 'catalog', 'detail', 'geocode'], ['$'], 'OBJECT', '!'),
    (['province'], ['$'], 'U32', 'status! total_item'),
    (['province', 'catalog', 'detail'], ['$'], 'VARCHAR', 'message!'),
    (['province', 'catalog'], ['$'], 'ARRAY', 'data!'),
    (['province', 'catalog'], ['$.data'], 'OBJECT', '[]!'),
    (['province'], ['$.data[]'], 'VARCHAR', 'id! nama! fullCode code'),
    (['catalog', 'detail'], ['$'], 'U32', 'code! page perPage totalPage totalItem'),
    (['catalog', 'detail'], ['$.data[]', '$.data'], 'VARCHAR', 'id! lotId! namaLot! nilaiLimit! uangJaminan! status'),
    (['catalog', 'detail'], ['$.data[]', '$.data'], 'VARCHAR', 'namaLokasi unitKerjaId namaUnitKerja caraPenawaran'),
    (['catalog', 'detail'], ['$.data[]', '$.data'], 'VARCHAR', 'tanggalBatasJaminan tglMulai tglSelesai'),
    (['catalog', 'detail'], ['$.data[]', '$.data'], 'U32', 'version'),
    (['detail'], ['$'], 'OBJECT', 'data!'),
    (['detail'], ['$.data'], 'VARCHAR', 'permohonanId kodeLot'),
    (['detail'], ['$.data'], 'U32', 'views'),
    (['detail'], ['$.data'], 'OBJECT', 'content'),
    (['detail'], ['$.data.content'], 'OBJECT', 'seller organizer'),
    (['detail'], ['$.data.content'], 'ARRAY', 'barangs attachments'),
    (['detail'], ['$.data.content.seller'], 'VARCHAR', 'namaPenjual namaOrganisasiPenjual namaKota namaProvinsi'),
    (['detail'], ['$.data.content.organizer'], 'VARCHAR', 'namaUnitKerja namaBank'),
    (['detail'], ['$.data.content.seller', '$.data.content.organizer'], 'VARCHAR', 'nomorTelepon alamat'),
    (['detail'], ['$.data.content.barangs'], 'OBJECT', '[]!'),
    (['detail'], ['$.data.content.barangs[]'], 'VARCHAR', 'id! nama buktiKepemilikan buktiKepemilikanNo alamat luas'),
    (['detail'], ['$.data.content.barangs[]'], 'VARCHAR', 'stnk nomorRangka nopol tahun warna'),
    (['detail'], ['$.data.content.barangs[]'], 'OBJECT', 'jenisBarang jenisObjek'),
    (['detail'], ['$.data.content.barangs[].jenisBarang', '$.data.content.barangs[].jenisObjek'], 'VARCHAR',
        'id! nama!'),
    (['geocode'], ['$'], 'VARCHAR', 'status!'),
    (['geocode'], ['$'], 'ARRAY', 'results!'),
    (['geocode'], ['$.results'], 'OBJECT', '[]!'),
    (['geocode'], ['$.results[]'], 'OBJECT', 'geometry!'),
    (['geocode'], ['$.results[].geometry'], 'OBJECT', 'location!'),
    (['geocode'], ['$.results[].geometry.location'], 'NUMBER', 'lat! lng!')
) AS rules(sources, parents, kind, keys),
    unnest(sources) AS s(source), unnest(parents) AS p(parent), unnest(string_split(keys, ' ')) AS k(key)
