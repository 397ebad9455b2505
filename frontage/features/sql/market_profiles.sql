-- Each property with its traffic, its tract's figures and the averages of its competitors.
SELECT site.property_id, site.latitude, site.longitude, square_foot, price_per_sqft, size_category,
       category_name AS property_category, road.total_aadt, road.foot_traffic_proxy, combined_traffic_accessibility,
       tract.total_population, population_density, tract.median_household_income,
       tract.total_spending_adjusted AS demographic_spending,
       tract.housing_adjusted AS demographic_housing_spending,
       tract.food_and_beverages_adjusted AS demographic_food_spending,
       tract.healthcare_adjusted AS demographic_healthcare_spending,
       tract.gas_and_energy_adjusted AS demographic_energy_spending,
       rivals.*
FROM property_details site
LEFT JOIN traffic_figures road USING (property_id)
LEFT JOIN tract_figures tract USING (census_tract),
LATERAL (
    SELECT count(*) AS competitor_count, (count(*) > 0)::INT AS has_competitors,
           coalesce(avg(rating), 0) AS avg_competitor_rating,
           coalesce(avg(aggregate_sentiment), 0) AS avg_competitor_sentiment,
           coalesce(avg(business_age), 0) AS avg_competitor_age,
           avg(weighted_rating) AS avg_competitor_weighted_rating
    FROM cleaned_search_results rival WHERE rival.property_id = site.property_id
) rivals
