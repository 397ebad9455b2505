-- The training table with its names as ordinal codes and its magnitudes from 0 to 1.
WITH magnitudes AS (
    SELECT competitor_id, weighted_rating, business_age, spending_adjusted, total_population,
           median_household_income, competitor_count, total_aadt, total_spending_adjusted
    FROM training_rows
), scaled AS (
    SELECT competitor_id,
           (COLUMNS(* EXCLUDE competitor_id) - min(COLUMNS(* EXCLUDE competitor_id)) OVER ())
           / coalesce(nullif(max(COLUMNS(* EXCLUDE competitor_id)) OVER ()
                             - min(COLUMNS(* EXCLUDE competitor_id)) OVER (), 0), 1)
    FROM magnitudes
)
SELECT competitor_id,
       (dense_rank() OVER (ORDER BY business_type_name) - 1)::INT AS business_type_encoded,
       (dense_rank() OVER (ORDER BY category_name) - 1)::INT AS category_encoded,
       scaled.* EXCLUDE competitor_id, aggregate_sentiment, foot_traffic_proxy, population_density,
       scaled.spending_adjusted / (scaled.total_population + 1) AS spending_per_capita,
       scaled.spending_adjusted * foot_traffic_proxy AS traffic_weighted_spending
FROM scaled JOIN training_rows USING (competitor_id)
