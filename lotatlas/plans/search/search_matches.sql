-- uses: located_points
-- Every pair of a saved search and a point that meets it.
SELECT search_id, located_points.*
FROM search_requests JOIN located_points
    ON coalesce(list_bool_or([contains(lower(title), lower(keyword)) FOR keyword IN keywords]), true)
    AND (min_price IS NULL OR reserve_price >= min_price)
    AND (max_price IS NULL OR reserve_price <= max_price)
    AND (coalesce(province, '') = '' OR seller_province = province)
    AND (coalesce(city, '') = '' OR seller_city = city)
