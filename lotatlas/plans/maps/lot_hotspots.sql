-- uses: globe_points
WITH RECURSIVE neighbours AS (
    SELECT a.detail_id, b.detail_id AS other
    FROM globe_points AS a JOIN globe_points AS b ON b.latitude BETWEEN a.latitude - 0.02 AND a.latitude + 0.02
    WHERE 2 * 6371000 * asin(sqrt(least(1,
        sin(radians(a.latitude - b.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ^ 2
    ))) <= 2000
), cores AS (
    SELECT detail_id FROM neighbours GROUP BY detail_id HAVING count(*) >= 4
), reached(detail_id, origin) AS (
    SELECT detail_id, detail_id FROM cores
    UNION
    SELECT other, origin FROM reached SEMI JOIN cores USING (detail_id) JOIN neighbours USING (detail_id)
)
SELECT detail_id,
    CASE WHEN detail_id IN (FROM cores) THEN 'core' WHEN min(origin) IS NOT NULL THEN 'border' ELSE 'noise' END AS role,
    min(origin) AS hotspot_id
FROM globe_points LEFT JOIN reached USING (detail_id)
GROUP BY detail_id
