-- Each property as a reader of the database finds it through its dimensions.
SELECT property_id, price, square_foot, price_per_sqft, address, category_name, census_tract, median_household_income
FROM property_details LEFT JOIN tract_figures USING (census_tract)
