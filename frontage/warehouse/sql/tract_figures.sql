-- The tract dimension: one row per tract, with the lower median in place of each missing figure.
WITH derived AS (
    SELECT census_tract, fetched_at, property_id, total_population, median_household_income,
           total_population / area_sq_miles AS population_density,
           white_alone AS american,
           black_or_african_american_alone AS african,
           try_cast(asian_alone::BIGINT + native_hawaiian_and_other_pacific_islander_alone AS INT) AS asian,
           american_indian_and_alaska_native_alone AS indian,
           native_hawaiian_and_other_pacific_islander_alone AS pacific_islander,
           some_other_race_alone AS other_race,
           two_or_more_races AS mixed_race,
           age_0_17 AS teen, age_18_34 AS young_adult, age_35_64 AS adult, age_65_plus AS senior,
           median_household_income / nullif(avg(median_household_income) OVER (), 0) AS wealth,
           wealth * 64835 * total_population AS total_spending_adjusted,
           wealth * 12188 * total_population AS housing_adjusted,
           wealth * 10373 * total_population AS healthcare_adjusted,
           wealth * 4708 * total_population AS food_and_beverages_adjusted,
           wealth * 1320 * total_population AS gas_and_energy_adjusted,
           wealth * 36245 * total_population AS other_spending_adjusted
    FROM current_census_lookups LEFT JOIN tract_area_lookup USING (census_tract)
), filled AS (
    SELECT census_tract, fetched_at, property_id,
           coalesce(COLUMNS(* EXCLUDE (census_tract, fetched_at, property_id, wealth)),
                    quantile_disc(COLUMNS(* EXCLUDE (census_tract, fetched_at, property_id, wealth)), 0.5) OVER ())
    FROM derived
)
SELECT census_tract, census_tract::BIGINT AS demographic_id, * EXCLUDE (census_tract, fetched_at, property_id)
FROM filled WHERE census_tract IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY census_tract ORDER BY fetched_at DESC, property_id) = 1
