-- Each property's nearest station and nearest counting point, in the form of a supplier's traffic lookup.
SELECT property_id, station_name AS nearest_station, distance_to_station_m,
       metres AS distance_to_nearest_traffic_point_m,
       if(isfinite(back_aadt), back_aadt, NULL) AS nearest_traffic_back_aadt,
       if(isfinite(ahead_aadt), ahead_aadt, NULL) AS nearest_traffic_ahead_aadt, fetched_at
FROM latest_scrapes JOIN nearest_stations USING (property_id)
LEFT JOIN (
    SELECT id AS property_id, point_id, metres FROM counting_point_distances WHERE kind = 'property'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY metres, point_id) = 1
) USING (property_id)
LEFT JOIN traffic_points USING (point_id)
