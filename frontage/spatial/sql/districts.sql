-- Groups of at least two businesses that steps of up to 100 metres connect.
WITH RECURSIVE links AS (
    SELECT place_id, neighbour_id FROM neighbour_distances WHERE metres <= 100
), reached(origin, place_id) AS (
    SELECT place_id, place_id FROM links
    UNION SELECT origin, neighbour_id FROM reached JOIN links USING (place_id) WHERE origin < neighbour_id
)
SELECT district_id, count(*) AS place_count, avg(latitude) AS center_latitude, avg(longitude) AS center_longitude,
       avg((success_category = 'Successful')::INT) AS successful_share
FROM (SELECT place_id, min(origin) AS district_id FROM reached GROUP BY place_id) JOIN latest_places USING (place_id)
GROUP BY district_id HAVING count(*) >= 2
