-- For each link of the star schema, how its child rows fare in finding a parent.
WITH measured AS (SELECT census_tract FROM tract_area_lookup WHERE area_sq_miles IS NOT NULL),
children AS (
    SELECT 'competitor_property' AS link_name, property_id::VARCHAR AS link_key,
           property_id IN (SELECT property_id FROM property_details) AS is_matched
    FROM competitor_details
    UNION ALL
    SELECT 'competitor_taxonomy', business_type_name,
           business_type_name IN (SELECT business_type_name FROM type_taxonomy)
    FROM competitor_details
    UNION ALL
    SELECT 'competitor_area', census_tract, census_tract IN (SELECT * FROM measured) FROM competitor_details
    UNION ALL
    SELECT 'property_area', census_tract, census_tract IN (SELECT * FROM measured) FROM property_details
    UNION ALL
    SELECT 'property_traffic', property_id::VARCHAR, property_id IN (SELECT property_id FROM traffic_figures)
    FROM property_details
    UNION ALL
    SELECT 'traffic_property', property_id::VARCHAR, property_id IN (SELECT property_id FROM property_details)
    FROM traffic_figures
)
SELECT link_name, count(children.link_name) AS child_rows, count(children.link_name) - count(link_key) AS null_keys,
       count(link_key) FILTER (NOT is_matched) AS unmatched_rows, count(link_key) FILTER (is_matched) AS matched_rows,
       count(DISTINCT link_key) FILTER (NOT is_matched) AS unmatched_keys
FROM unnest(['competitor_property', 'competitor_taxonomy', 'competitor_area',
             'property_area', 'property_traffic', 'traffic_property']) links(link_name)
LEFT JOIN children USING (link_name)
GROUP BY link_name
