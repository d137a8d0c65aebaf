-- uses: stream_lot_upserts, stream_detail_upserts
SELECT lot.id, detail.id AS detail_id, lot_id, title, reserve_price, status,
    coalesce((CASE WHEN json_valid(assets_json) THEN assets_json END) ->> '$[0].alamat', location_name) AS address,
    latitude AS lat, longitude AS lng
FROM stream_lot_upserts AS lot JOIN stream_detail_upserts AS detail USING (lot_id)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
