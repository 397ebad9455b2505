-- The model's inputs for each property, before scaling and encoding.
SELECT property_id, property_category, foot_traffic_proxy, competitor_count,
       coalesce(spending, 0) AS spending_adjusted, median_household_income, total_aadt, population_density,
       coalesce(spending / nullif(total_population + 1, 0), 0) AS spending_per_capita,
       coalesce(spending * foot_traffic_proxy, 0) AS traffic_weighted_spending
FROM (
    SELECT *, CASE property_category
        WHEN 'restaurant' THEN demographic_food_spending
        WHEN 'retail' THEN demographic_spending
        WHEN 'services' THEN demographic_healthcare_spending
        WHEN 'mixed use' THEN demographic_housing_spending
        WHEN 'office' THEN demographic_energy_spending END AS spending
    FROM market_profiles
)
