-- The scores of the properties without competitors, held to the usual ranges.
SELECT property_id,
       CASE WHEN b < 1 THEN 1 WHEN b > 100 THEN 100 ELSE b END AS business_suitability_score,
       CASE WHEN l < 1 THEN 1 WHEN l > 10 THEN 10 ELSE l END AS longevity_score,
       f AS raw_category_fit_score,
       CASE WHEN f < 1 THEN 1 WHEN f > 10 THEN 10 ELSE f END AS category_fit_score,
       10 * (0.5 * density + 0.5 * spending) AS market_saturation_index
FROM (
    SELECT *, 100 * (0.4 / log_price + 0.3 * income + 0.3 * proxy) AS b,
           10 * (0.5 * income + 0.3 * proxy + 0.2 * aadt) AS l, 0.5 * spending + 0.3 * proxy + 0.2 * income AS f
    FROM uncontested_properties
)
