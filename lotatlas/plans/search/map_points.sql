-- uses: located_points
SELECT * EXCLUDE (seller_province, seller_city) FROM located_points
