-- The mean scores under each of the baseline's labels.
SELECT success_prediction, count(*) AS property_count, count(business_suitability_score) AS scored_count,
       avg(business_suitability_score) AS mean_suitability, avg(longevity_score) AS mean_longevity,
       avg(market_saturation_index) AS mean_saturation
FROM baseline_labels JOIN suitability USING (property_id) JOIN saturation USING (property_id)
GROUP BY success_prediction
