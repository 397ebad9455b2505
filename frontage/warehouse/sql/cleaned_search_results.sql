-- Each competitor once, with everything that its own row determines, its label included.
WITH distinct_rows AS (
    SELECT DISTINCT competitor_id, property_id, place_id, name, type, user_ratings_total,
           census_tract AS raw_tract, fetched_at, delivered_on,
           if(isfinite(COLUMNS('^rating|sentiment|business_age|itude|distance|aadt|population|income')),
              COLUMNS('^rating|sentiment|business_age|itude|distance|aadt|population|income'), NULL)
    FROM competitor_places
), measured AS (
    SELECT distinct_rows.*, code AS census_tract, lower(trim(type, ' ')) AS business_type_name,
           rating AS r, user_ratings_total::BIGINT AS n, coalesce(business_age, 0) AS a,
           CASE WHEN top_review_sentiment IS NULL THEN coalesce(low_review_sentiment, 0)
                WHEN low_review_sentiment IS NULL THEN top_review_sentiment
                ELSE (top_review_sentiment + low_review_sentiment) / 2 END AS s
    FROM distinct_rows LEFT JOIN tract_codes USING (raw_tract)
)
SELECT * EXCLUDE (r, n, a, s), s AS aggregate_sentiment,
       if(r IS NULL OR n IS NULL, 0, r * n / nullif(n + 1, 0)) AS weighted_rating,
       distance_to_station / 1000 AS distance_to_station_km,
       1 / nullif(distance_to_station_km + 1, 0) AS foot_traffic_proxy,
       CASE WHEN r >= 4.4 AND n >= 50 AND s >= 0.7 AND a >= 0.5 THEN 'Successful'
            WHEN r >= 4.5 AND s >= 0.6 AND a < 0.2 THEN 'Successful'
            WHEN r >= 4.2 AND n >= 200 AND s >= 0.65 THEN 'Successful'
            WHEN r >= 3.5 AND r < 4.4 AND s >= 0.35 AND n > 10 THEN 'Potential'
            WHEN a < 0.3 AND r >= 3.5 AND r < 4.5 AND s >= 0.3 THEN 'Potential'
            WHEN a >= 0.5 AND r >= 3.8 AND n >= 20 THEN 'Potential'
            WHEN s >= 0.45 AND n >= 30 THEN 'Potential'
            ELSE 'Not Successful' END AS success_category
FROM measured
