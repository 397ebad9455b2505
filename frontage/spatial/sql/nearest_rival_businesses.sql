-- The five nearest businesses of each property's own category.
SELECT site.property_id, (row_number() OVER (PARTITION BY site.property_id ORDER BY metres,
       place_id))::INT AS rival_rank,
       place_id, name, metres AS distance_m
FROM business_distances JOIN latest_scrapes site USING (property_id) JOIN latest_places place USING (place_id)
WHERE site.category_name = place.category_name
QUALIFY rival_rank <= 5
