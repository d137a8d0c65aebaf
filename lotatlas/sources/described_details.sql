-- The stored details with their assets as a list, and the flags that many queries test.
SELECT *,
    json_extract(CASE WHEN json_valid(assets_json) THEN assets_json ELSE '[]' END, '$[*]') AS assets,
    assets[1] ->> 'alamat' AS first_address,
    assets[1] ->> '$.jenisObjek.nama' AS first_type,
    latitude IS NOT NULL AND longitude IS NOT NULL AS located,
    coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS mappable,
    row_number() OVER (PARTITION BY lot_id ORDER BY ingested_at DESC, id DESC) = 1 AS newest
FROM lot_details
