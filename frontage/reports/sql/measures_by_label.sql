-- Count, mean, deviation and median of each success measure under each label.
SELECT success_category, feature, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       median(x) AS median_value
FROM success_measures GROUP BY ALL
