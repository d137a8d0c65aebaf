SELECT id, lot_id, latitude, longitude FROM lot_details WHERE latitude IS NOT NULL AND longitude IS NOT NULL
