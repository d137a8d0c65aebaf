-- uses: globe_points
SELECT CAST(floor(4096 * x) AS BIGINT) AS cell_x, CAST(floor(4096 * y) AS BIGINT) AS cell_y,
    count(*) AS n, avg(latitude) AS lat, avg(longitude) AS lng
FROM globe_points
GROUP BY ALL
