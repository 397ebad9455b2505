-- The business suitability and the longevity of each property under the baseline's probabilities.
WITH aged AS (
    SELECT property_id, price_per_sqft, avg_competitor_weighted_rating, avg_competitor_age AS age,
           coalesce((age - min(age) OVER ()) / nullif(max(age) OVER () - min(age) OVER (), 0), 0) AS scaled_age
    FROM market_profiles
), raw AS (
    SELECT property_id, successful_prob, ln(1 + total_aadt) * foot_traffic_proxy AS passing,
           1 - market_saturation_index AS room,
           successful_prob * (0.3 / nullif(ln(1 + price_per_sqft), 0) + 0.25 * avg_competitor_weighted_rating
                              + 0.2 * saturation.competitor_count + 0.15 * room + 0.1 * passing) AS b,
           successful_prob * (0.4 * scaled_age + 0.3 * room + 0.2 * median_household_income + 0.1 * passing) AS l
    FROM aged JOIN scaled_property_features USING (property_id) JOIN saturation USING (property_id)
    JOIN baseline_labels USING (property_id)
)
SELECT property_id, successful_prob, passing AS transformed_traffic, b AS business_score, l AS longevity_score_raw,
       1 + 99 * (b - min(b) OVER ()) / nullif(max(b) OVER () - min(b) OVER (), 0) AS business_suitability_score,
       1 + 9 * (l - min(l) OVER ()) / nullif(max(l) OVER () - min(l) OVER (), 0) AS longevity_score
FROM raw
