-- uses: located_points
SELECT detail_id, lot_id, title,
    coalesce(nullif(status, ''), 'UNKNOWN') AS status_label,
    coalesce(nullif(address, ''), 'No Address') AS address_label,
    'https://auctions.example/lot/detail/' || lot_id AS link,
    'Rp ' || replace(format('{:,}', reserve_price), ',', '.') AS price_label
FROM located_points
