-- The nearest counting point of each business, with its road traffic.
SELECT place_id, point_id, metres AS distance_m, back AS back_aadt, ahead AS ahead_aadt, back + ahead AS total_aadt
FROM latest_places
LEFT JOIN (
    SELECT id AS place_id, point_id, metres FROM counting_point_distances WHERE kind = 'place'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY metres, point_id) = 1
) USING (place_id)
LEFT JOIN (
    SELECT point_id, if(isfinite(back_aadt), back_aadt, NULL) AS back,
           if(isfinite(ahead_aadt), ahead_aadt, NULL) AS ahead
    FROM traffic_points
) USING (point_id)
