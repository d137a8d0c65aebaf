SELECT facet, value, row_number() OVER (PARTITION BY facet ORDER BY value) AS position
FROM (SELECT 'province' AS facet, seller_province AS value FROM lot_details UNION SELECT 'city',
    seller_city FROM lot_details)
WHERE value <> ''
