SELECT lot_id, reserve_price FROM lots WHERE reserve_price BETWEEN 500000000 AND 3000000000
