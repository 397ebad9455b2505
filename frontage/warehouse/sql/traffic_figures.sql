-- The traffic dimension: the latest lookup of each property, with the mean in place of each missing figure.
WITH latest AS (
    SELECT property_id, nearest_station,
           if(isfinite(distance_to_station_m), distance_to_station_m / 1000, NULL) AS km,
           if(isfinite(nearest_traffic_back_aadt), nearest_traffic_back_aadt, NULL) AS back,
           if(isfinite(nearest_traffic_ahead_aadt), nearest_traffic_ahead_aadt, NULL) AS ahead
    FROM property_traffic
    QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY fetched_at DESC) = 1
)
SELECT property_id, property_id AS traffic_id, coalesce(nearest_station, 'Unknown') AS nearest_station,
       coalesce(km, avg(km) OVER ()) AS distance_to_station_km,
       coalesce(back, avg(back) OVER ()) + coalesce(ahead, avg(ahead) OVER ()) AS total_aadt,
       1 / nullif(distance_to_station_km + 1, 0) AS foot_traffic_proxy,
       total_aadt / 2 AS combined_traffic_accessibility
FROM latest
