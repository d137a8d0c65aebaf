-- uses: located_points
SELECT lot_id, title, reserve_price, status, address, lat, lng FROM located_points
