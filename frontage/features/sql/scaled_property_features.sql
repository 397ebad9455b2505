-- The model's inputs for each property, scaled and encoded over all properties.
WITH scaled AS (
    SELECT property_id, property_category, foot_traffic_proxy, competitor_count,
           (COLUMNS('spending|income|aadt|density') - min(COLUMNS('spending|income|aadt|density')) OVER ())
           / coalesce(nullif(max(COLUMNS('spending|income|aadt|density')) OVER ()
                             - min(COLUMNS('spending|income|aadt|density')) OVER (), 0), 1)
    FROM unscaled_property_features
)
SELECT property_id, foot_traffic_proxy, spending_adjusted, median_household_income, total_aadt,
       if(property_category IS NULL, NULL, dense_rank() OVER (ORDER BY property_category NULLS LAST) - 1)::INT
           AS category_encoded,
       population_density, competitor_count, spending_per_capita, traffic_weighted_spending
FROM scaled
