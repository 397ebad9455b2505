-- The rating, sentiment and age that each business's reviews give it.
WITH reviews AS (
    SELECT DISTINCT *, stars BETWEEN 1 AND 5 AS rated
    FROM place_reviews JOIN review_polarity USING (review_id, place_id)
)
SELECT place_id, count(*) AS review_count,
       coalesce(sum(stars) FILTER (rated), 0) / (count(*) FILTER (rated) + 1) AS weighted_rating,
       first(sentiment ORDER BY stars DESC, posted_at DESC, review_id DESC) FILTER (rated AND sentiment IS NOT NULL)
           AS top_review_sentiment,
       first(sentiment ORDER BY stars, posted_at DESC, review_id DESC) FILTER (rated AND sentiment IS NOT NULL)
           AS low_review_sentiment,
       coalesce((top_review_sentiment + low_review_sentiment) / 2, 0) AS aggregate_sentiment,
       (DATE '2025-02-01' - make_timestamp(epoch_us(min(posted_at)))::DATE) / 365.25::DOUBLE AS business_age
FROM reviews GROUP BY place_id
