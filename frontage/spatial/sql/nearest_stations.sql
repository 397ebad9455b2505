-- The nearest station of each property.
SELECT property_id, station_id, station_name, metres AS distance_to_station_m,
       1 / (metres / 1000 + 1) AS foot_traffic_proxy
FROM latest_scrapes
LEFT JOIN (
    SELECT * FROM station_distances QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY metres, station_id) = 1
) USING (property_id)
LEFT JOIN transit_stations USING (station_id)
