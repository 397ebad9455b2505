-- The latest census lookup of each property.
SELECT lookup.* REPLACE (
    code AS census_tract,
    if(isfinite(total_population), total_population, NULL) AS total_population,
    if(isfinite(median_household_income), median_household_income, NULL) AS median_household_income)
FROM property_demographics lookup LEFT JOIN tract_codes ON lookup.census_tract = raw_tract
QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY fetched_at DESC) = 1
