-- The ten most suitable properties of each city and category.
SELECT state, city, category_name,
       (row_number() OVER (PARTITION BY state, city, category_name ORDER BY round(score, 6) DESC, property_id))::INT
           AS site_rank,
       property_id, score AS business_suitability_score, used_fallback
FROM (
    SELECT upper(trim(state, ' ')) AS state, lower(trim(city, ' ')) AS city, category_name, property_id,
           fallback.property_id IS NOT NULL AS used_fallback,
           if(used_fallback, fallback.business_suitability_score, suitability.business_suitability_score) AS score
    FROM latest_scrapes JOIN suitability USING (property_id) LEFT JOIN clipped_fallbacks fallback USING (property_id)
)
WHERE score IS NOT NULL AND state != '' AND city != '' AND category_name != ''
QUALIFY site_rank <= 10
