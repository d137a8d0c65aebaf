-- uses: located_points
SELECT lot_id, title, reserve_price, status, address, lat, lng
FROM located_points
WHERE regexp_matches(lower(title), 'tanah|ruko')
    AND reserve_price BETWEEN 500000000 AND 3000000000
    AND seller_province = 'VALENDRA RAYA'
