-- Every property, business, station and counting point that has a usable position.
SELECT * FROM (
    SELECT 'property' AS kind, property_id AS id, latitude, longitude FROM latest_scrapes
    UNION ALL SELECT 'place', place_id, latitude, longitude FROM latest_places
    UNION ALL SELECT 'station', station_id, latitude, longitude FROM transit_stations
    UNION ALL SELECT 'point', point_id, latitude, longitude FROM traffic_points
)
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND latitude != 0 AND longitude != 0
