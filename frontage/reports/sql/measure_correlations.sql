-- Pearson's coefficient of each ordered pair of success measures.
WITH names AS (SELECT unnest(['rating', 'aggregate_sentiment', 'user_ratings_total', 'business_age']) AS feature),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.x, b.x AS y
    FROM success_measures a JOIN success_measures b USING (competitor_id) WHERE a.x IS NOT NULL AND b.x IS NOT NULL
)
SELECT feature_a, feature_b, count(x) AS pair_count,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM (SELECT a.feature AS feature_a, b.feature AS feature_b FROM names a, names b)
LEFT JOIN pairs USING (feature_a, feature_b)
GROUP BY feature_a, feature_b
