-- Each rule that a raw competitor breaks.
SELECT competitor_id, rule_name, property_id
FROM (
    SELECT competitor_id, property_id,
           property_id IS NULL AS missing_property,
           property_id IS NOT NULL AND property_id NOT IN (SELECT property_id
           FROM property_listings) AS unlisted_property,
           type IS NULL OR business_type_name NOT IN (SELECT business_type_name FROM type_taxonomy) AS unmapped_type,
           census_tract IS NULL AS bad_tract,
           rating < 1 OR rating > 5 AS bad_rating,
           abs(top_review_sentiment) > 1 OR abs(low_review_sentiment) > 1 AS bad_sentiment,
           user_ratings_total < 0 OR business_age < 0 OR distance_to_station < 0 AS negative_value,
           coalesce(latitude = 0 OR longitude = 0 OR abs(latitude) > 90 OR abs(longitude) > 180, true) AS bad_position
    FROM cleaned_search_results
) UNPIVOT (is_broken FOR rule_name IN (COLUMNS(* EXCLUDE (competitor_id, property_id))))
WHERE is_broken
