-- The great-circle metres from every property to every business.
SELECT a.id AS property_id, b.id AS place_id,
       2 * 6371000 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * sin(radians(b.longitude - a.longitude) / 2) ** 2))) AS metres
FROM positions a JOIN positions b ON a.kind = 'property' AND b.kind = 'place'
