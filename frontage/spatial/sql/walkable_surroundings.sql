-- The businesses, stations and rivals within a kilometre of each property.
WITH businesses AS (
    SELECT site.property_id, count(*) AS places, count(*) FILTER (site.category_name = place.category_name) AS rivals,
           avg(rating) FILTER (site.category_name = place.category_name) AS mean_rival_rating
    FROM business_distances JOIN latest_scrapes site USING (property_id) JOIN latest_places place USING (place_id)
    WHERE metres <= 1000 GROUP BY ALL
), stops AS (
    SELECT property_id, count(*) AS stations FROM station_distances WHERE metres <= 1000 GROUP BY ALL
)
SELECT property_id, coalesce(places, 0) AS place_count, coalesce(stations, 0) AS station_count,
       coalesce(rivals, 0) AS rival_count, mean_rival_rating
FROM (SELECT id AS property_id FROM positions WHERE kind = 'property')
LEFT JOIN businesses USING (property_id) LEFT JOIN stops USING (property_id)
