-- The unclipped scores of the properties without competitors, with population density.
SELECT property_id,
       100 * (0.35 / log_price + 0.25 * income + 0.2 * proxy + 0.2 * density) AS raw_business_suitability_score,
       10 * (0.4 * income + 0.3 * proxy + 0.2 * aadt + 0.1 * density) AS raw_longevity_score,
       10 * (0.4 * spending + 0.3 * proxy + 0.2 * income + 0.1 * density) AS raw_category_fit_score,
       0.5 * density + 0.5 * spending AS raw_market_saturation_index
FROM uncontested_properties
