SELECT lot_id, title FROM lots WHERE regexp_matches(lower(title), 'tanah|ruko')
