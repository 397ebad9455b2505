-- The mean polarity of the listed words in each review.
WITH split AS (
    SELECT DISTINCT review_id, place_id, regexp_extract_all(lower(review_text), '\p{L}+') AS words FROM place_reviews
), listed AS (
    SELECT review_id, count(*) AS hits, avg(polarity) AS mean_polarity
    FROM (SELECT review_id, unnest(words) AS word FROM split) JOIN sentiment_words USING (word) GROUP BY review_id
)
SELECT review_id, place_id, coalesce(hits, 0)::INT AS matched_words,
       if(len(words) > 0, coalesce(mean_polarity, 0), NULL) AS sentiment
FROM split LEFT JOIN listed USING (review_id)
