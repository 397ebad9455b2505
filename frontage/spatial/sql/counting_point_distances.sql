-- The great-circle metres from every business and property to every counting point.
SELECT a.kind, a.id, b.id AS point_id,
       2 * 6371000 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * sin(radians(b.longitude - a.longitude) / 2) ** 2))) AS metres
FROM positions a JOIN positions b ON a.kind IN ('place', 'property') AND b.kind = 'point'
