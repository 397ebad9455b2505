-- Count, mean, deviation and quartiles of the success measures and of competitor density.
SELECT feature, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM unnest(['rating', 'aggregate_sentiment', 'user_ratings_total', 'business_age', 'competitor_density'])
    names(feature)
LEFT JOIN (
    SELECT feature, x FROM success_measures UNION ALL SELECT 'competitor_density', competitor_density FROM saturation
) USING (feature)
GROUP BY feature
