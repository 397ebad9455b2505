-- How far the properties' features lie from those of the competitors that the model learned from.
WITH sides AS (
    SELECT true AS is_training, * FROM training_rows
    UNION ALL BY NAME SELECT false AS is_training, * FROM unscaled_property_features
    UNION ALL BY NAME SELECT NULL AS is_training
), observed AS (
    SELECT is_training,
           unnest(['foot_traffic_proxy', 'spending_adjusted', 'median_household_income', 'total_aadt',
                   'population_density', 'competitor_count']) AS feature,
           unnest([foot_traffic_proxy, spending_adjusted, median_household_income, total_aadt,
                   population_density, competitor_count]) AS x
    FROM sides
)
SELECT feature, avg(x) FILTER (is_training) AS train_mean, avg(x) FILTER (NOT is_training) AS score_mean,
       stddev_samp(x) FILTER (is_training) AS train_std, (score_mean - train_mean) / nullif(train_std, 0) AS mean_shift,
       avg((x IS NULL)::INT) FILTER (is_training) AS train_null_share,
       avg((x IS NULL)::INT) FILTER (NOT is_training) AS score_null_share
FROM observed GROUP BY feature
