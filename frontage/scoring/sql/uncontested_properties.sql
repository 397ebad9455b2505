-- The scaled figures of the properties without competitors.
SELECT property_id, nullif(ln(1 + price_per_sqft), 0) AS log_price, median_household_income AS income,
       total_aadt AS aadt, population_density AS density, spending_adjusted AS spending, foot_traffic_proxy AS proxy
FROM scaled_property_features JOIN latest_scrapes USING (property_id)
WHERE competitor_count = 0
