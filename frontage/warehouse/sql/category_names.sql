-- Every category that a scrape has named.
SELECT DISTINCT lower(category) AS category_name FROM property_listings WHERE category IS NOT NULL
