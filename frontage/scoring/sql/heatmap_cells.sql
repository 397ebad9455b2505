-- Business scores on a grid of a hundredth of a degree, with the centre of the map.
WITH shown AS (
    SELECT latitude, longitude, business_score FROM suitability JOIN latest_scrapes USING (property_id)
    WHERE business_score IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
      AND latitude != 0 AND longitude != 0
)
SELECT floor(latitude * 100)::INT AS lat_cell, floor(longitude * 100)::INT AS lon_cell, count(*) AS property_count,
       sum(business_score) AS score_sum, avg(business_score) AS score_mean,
       (SELECT avg(latitude) FROM shown) AS center_latitude, (SELECT avg(longitude) FROM shown) AS center_longitude
FROM shown GROUP BY lat_cell, lon_cell
