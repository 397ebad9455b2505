-- Each property's latest scrape, with the number of its scrapes and its price before.
SELECT property_id, price, square_foot, price_per_sqft, size_category, category_name, fetched_at,
       min(fetched_at) OVER so_far AS first_fetched_at, count(*) OVER so_far AS scrape_count,
       lag(price) OVER so_far AS previous_price
FROM cleaned_scrapes
WINDOW so_far AS (PARTITION BY property_id ORDER BY fetched_at)
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY property_id)
