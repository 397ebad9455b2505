-- The business of each place: the places of its name that steps of up to 50 metres lead to.
WITH RECURSIVE named AS (
    SELECT place_id, regexp_replace(lower(name), '[^\p{L}\p{Nd}]', '', 'g') AS name_key FROM latest_places
), links AS (
    SELECT here.place_id, neighbour_id
    FROM neighbour_distances JOIN named here USING (place_id) JOIN named there ON there.place_id = neighbour_id
    WHERE metres <= 50 AND here.name_key = there.name_key AND here.name_key != ''
), reached(origin, place_id) AS (
    SELECT place_id, place_id FROM named
    UNION SELECT origin, neighbour_id FROM reached JOIN links USING (place_id)
)
SELECT place_id, min(origin) AS business_id, count(*) AS place_count FROM reached GROUP BY place_id
