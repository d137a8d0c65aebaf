-- uses: described_details
SELECT 'orphan_detail' AS finding, id, lot_id FROM lot_details ANTI JOIN lots USING (lot_id)
UNION ALL SELECT 'superseded_detail', id, lot_id FROM described_details WHERE NOT newest
UNION ALL SELECT 'half_coordinates', id, lot_id FROM lot_details WHERE (latitude IS NULL) <> (longitude IS NULL)
UNION ALL SELECT 'off_globe', id, lot_id FROM described_details WHERE located AND NOT mappable
UNION ALL SELECT 'zero_coordinates', id, lot_id FROM lot_details WHERE latitude = 0 AND longitude = 0
UNION ALL SELECT 'no_assets', id, lot_id FROM described_details WHERE len(assets) = 0
UNION ALL SELECT 'no_price', id, lot_id FROM lots WHERE reserve_price <= 0
UNION ALL SELECT 'deposit_above_price', id, lot_id FROM lots WHERE reserve_price > 0 AND reserve_price < deposit
UNION ALL SELECT 'no_status', id, lot_id FROM lots WHERE coalesce(trim(status, $white_space), '') = ''
