-- Each business once per property, with figures from its reviews, its position and its tract, and its label.
WITH kept AS (
    SELECT * FROM cleaned_search_results JOIN merged_places USING (place_id)
    QUALIFY row_number() OVER (PARTITION BY property_id, business_id ORDER BY fetched_at DESC, competitor_id DESC) = 1
), reviews AS (
    SELECT DISTINCT *, stars BETWEEN 1 AND 5 AND sentiment IS NOT NULL AS telling
    FROM place_reviews JOIN review_polarity USING (review_id, place_id) JOIN merged_places USING (place_id)
), pooled AS (
    SELECT business_id, first(sentiment ORDER BY stars DESC, posted_at DESC, review_id DESC) FILTER (telling) AS top,
           first(sentiment ORDER BY stars, posted_at DESC, review_id DESC) FILTER (telling) AS low,
           (DATE '2025-02-01' - make_timestamp(epoch_us(min(posted_at)))::DATE) / 365.25::DOUBLE AS age
    FROM reviews GROUP BY business_id
), closest AS (
    SELECT competitor_id, kind, min({
               metres: 2 * 6371000 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ** 2
                   + cos(radians(a.latitude)) * cos(radians(b.latitude))
                     * sin(radians(b.longitude - a.longitude) / 2) ** 2))),
               id: b.id
           }) AS target
    FROM kept a JOIN positions b ON b.kind IN ('station', 'point')
    WHERE abs(a.latitude) <= 90 AND abs(a.longitude) <= 180 AND a.latitude != 0 AND a.longitude != 0
    GROUP BY competitor_id, kind
), assembled AS (
    SELECT kept.competitor_id, property_id, business_id, name, rating, user_ratings_total, census_tract,
           top AS top_review_sentiment, low AS low_review_sentiment, age AS business_age,
           station.target.metres AS distance_to_station,
           if(isfinite(back_aadt) AND isfinite(ahead_aadt), back_aadt + ahead_aadt, NULL) AS total_aadt,
           tract.total_population, tract.median_household_income,
           rating AS r, user_ratings_total::BIGINT AS n, coalesce(age, 0) AS a, coalesce((top + low) / 2, 0) AS s
    FROM kept
    LEFT JOIN pooled USING (business_id)
    LEFT JOIN tract_figures tract USING (census_tract)
    LEFT JOIN closest station ON station.competitor_id = kept.competitor_id AND station.kind = 'station'
    LEFT JOIN closest road ON road.competitor_id = kept.competitor_id AND road.kind = 'point'
    LEFT JOIN traffic_points ON point_id = road.target.id
)
SELECT * EXCLUDE (r, n, a, s), if(r IS NULL OR n IS NULL, 0, r * n / nullif(n + 1, 0)) AS weighted_rating,
       s AS aggregate_sentiment, 1 / (distance_to_station / 1000 + 1) AS foot_traffic_proxy,
       CASE WHEN r >= 4.4 AND n >= 50 AND s >= 0.7 AND a >= 0.5 THEN 'Successful'
            WHEN r >= 4.5 AND s >= 0.6 AND a < 0.2 THEN 'Successful'
            WHEN r >= 4.2 AND n >= 200 AND s >= 0.65 THEN 'Successful'
            WHEN r >= 3.5 AND r < 4.4 AND s >= 0.35 AND n > 10 THEN 'Potential'
            WHEN a < 0.3 AND r >= 3.5 AND r < 4.5 AND s >= 0.3 THEN 'Potential'
            WHEN a >= 0.5 AND r >= 3.8 AND n >= 20 THEN 'Potential'
            WHEN s >= 0.45 AND n >= 30 THEN 'Potential'
            ELSE 'Not Successful' END AS success_category
FROM assembled
