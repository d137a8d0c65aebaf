SELECT id, lot_id, seller_province, seller_city FROM lot_details WHERE seller_province = 'VALENDRA RAYA'
