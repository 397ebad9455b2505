-- The cleaned latest scrape of each property.
SELECT * FROM cleaned_scrapes QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY fetched_at DESC) = 1
