-- How well each property's category fits, with the category weighing as one feature of nine.
SELECT property_id, raw AS raw_category_fit_score,
       1 + 9 * (raw - min(raw) OVER ()) / nullif(max(raw) OVER () - min(raw) OVER (), 0) AS category_fit_score
FROM (
    SELECT property_id,
           spending_adjusted / 9 + 0.3 * scaled_sentiment / nullif(max(scaled_sentiment) OVER (), 0)
           + 0.2 * competitor_count / nullif(max(competitor_count) OVER (), 0) AS raw
    FROM scaled_property_features JOIN saturation USING (property_id, competitor_count)
)
