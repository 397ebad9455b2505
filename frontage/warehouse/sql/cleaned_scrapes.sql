-- Every distinct scrape with a numeric price and size. The price per square foot is rounded in integers.
WITH parsed AS (
    SELECT DISTINCT *,
           nullif(regexp_extract(trim(replace(replace(price, '$', ''), ',', ''), ' '), '^[0-9]+(\.[0-9]+)?$'),
               '') AS digits,
           try_cast(trunc(abs(square_foot)) AS INT) AS area
    FROM property_listings
), scaled AS (
    SELECT *, replace(digits, '.', '')::HUGEINT AS numerator,
           ('1' || repeat('0', length(split_part(digits, '.', 2))))::HUGEINT * nullif(area, 0) AS denominator
    FROM parsed
)
SELECT property_id, coalesce(digits::DOUBLE, 0) AS price, coalesce(area, 0) AS square_foot,
       ((200 * numerator + denominator) // (2 * denominator))::DOUBLE / 100 AS price_per_sqft,
       CASE WHEN area > 5000 THEN 'Large' WHEN area > 3000 THEN 'Medium' ELSE 'Small' END AS size_category,
       lower(category) AS category_name, address, city, state, zip_code, property_link,
       if(isfinite(latitude), latitude, 0) AS latitude, if(isfinite(longitude), longitude, 0) AS longitude,
       fetched_at, delivered_on
FROM scaled
