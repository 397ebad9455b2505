-- The spending per business in each tract and category, if one more opened.
WITH demand AS (
    SELECT census_tract, unnest(['restaurant', 'retail', 'services', 'mixed use', 'office']) AS category_name,
           unnest([food_and_beverages_adjusted, total_spending_adjusted, healthcare_adjusted, housing_adjusted,
                   gas_and_energy_adjusted]) AS spending
    FROM tract_figures
)
SELECT census_tract, category_name, spending, count(place_id) AS place_count,
       spending / (place_count + 1) AS spending_per_business
FROM demand LEFT JOIN latest_places USING (census_tract, category_name)
GROUP BY census_tract, category_name, spending
