-- The competitor table, apart from its hashed type id.
SELECT competitor_id, property_id, name, business_type_name, rating, user_ratings_total, weighted_rating,
       aggregate_sentiment, business_age, latitude, longitude, distance_to_station_km, foot_traffic_proxy,
       wealth * 64835 * total_population AS total_spending_adjusted,
       wealth * 12188 * total_population AS housing_adjusted,
       wealth * 10373 * total_population AS healthcare_adjusted,
       wealth * 4708 * total_population AS food_and_beverages_adjusted,
       wealth * 1320 * total_population AS gas_and_energy_adjusted,
       wealth * 36245 * total_population AS other_spending_adjusted,
       census_tract, total_population, total_aadt, median_household_income
FROM (
    SELECT *, median_household_income / nullif(avg(median_household_income) OVER (), 0) AS wealth
    FROM cleaned_search_results
)
