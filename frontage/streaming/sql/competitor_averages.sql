-- The number of each property's competitors, and their averages.
SELECT property_id, count(*) AS competitor_count, avg(rating) AS avg_competitor_rating,
       avg(aggregate_sentiment) AS avg_competitor_sentiment, avg(business_age) AS avg_competitor_age,
       avg(weighted_rating) AS avg_competitor_weighted_rating, max(fetched_at) AS last_fetched_at
FROM cleaned_search_results WHERE property_id IS NOT NULL GROUP BY property_id
