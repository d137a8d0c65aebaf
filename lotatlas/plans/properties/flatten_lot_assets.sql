-- uses: described_details
SELECT id AS detail_id, CAST(position AS INTEGER) AS position, lot_id, asset ->> 'id' AS asset_id,
    asset ->> 'nama' AS name,
    asset ->> 'buktiKepemilikan' AS deed_type, asset ->> 'buktiKepemilikanNo' AS deed_number,
    asset ->> 'alamat' AS address,
    asset ->> 'nopol' AS plate, asset ->> '$.jenisObjek.nama' AS asset_type,
    CASE WHEN regexp_full_match(asset ->> 'luas', '[0-9]+([.,][0-9]+)?( m2)?')
        THEN nullif(CAST(replace(replace(asset ->> 'luas', ' m2', ''), ',', '.') AS DOUBLE), 0)
    END AS area_m2
FROM described_details, unnest(assets) WITH ORDINALITY AS listed(asset, position)
