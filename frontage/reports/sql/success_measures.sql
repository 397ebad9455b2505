-- The four measures that define success, a row for each, nulls included.
SELECT competitor_id, success_category,
       unnest(['rating', 'aggregate_sentiment', 'user_ratings_total', 'business_age']) AS feature,
       unnest([rating, aggregate_sentiment, user_ratings_total, business_age]) AS x
FROM training_rows
