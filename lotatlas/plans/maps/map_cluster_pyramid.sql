-- uses: globe_points
SELECT CAST(zoom AS INTEGER) AS zoom,
    CAST(floor(4 * 2 ^ zoom * x) AS BIGINT) AS cell_x, CAST(floor(4 * 2 ^ zoom * y) AS BIGINT) AS cell_y,
    count(*) AS n, avg(latitude) AS lat, avg(longitude) AS lng,
    min(reserve_price) FILTER (reserve_price > 0) AS min_price,
    max(reserve_price) FILTER (reserve_price > 0) AS max_price,
    CASE WHEN count(*) = 1 THEN min(lot_id) END AS lot_id
FROM globe_points, generate_series(5, 16) AS zooms(zoom)
GROUP BY 1, 2, 3
