-- How crowded each property's market is.
WITH dense AS (
    SELECT property_id, competitor_count, avg_competitor_sentiment AS mood,
           coalesce(total_population / nullif(population_density, 0), 0) AS estimated_area,
           if(estimated_area = 0, 0, competitor_count / estimated_area * 1000) AS density
    FROM market_profiles
)
SELECT property_id, competitor_count, estimated_area, density AS competitor_density,
       coalesce((density - min(density) OVER ()) / nullif(max(density) OVER () - min(density) OVER (), 0), 0)
           AS scaled_density,
       coalesce((mood - min(mood) OVER ()) / nullif(max(mood) OVER () - min(mood) OVER (), 0), 0) AS scaled_sentiment,
       10 * scaled_density * (1 - scaled_sentiment) AS market_saturation_index
FROM dense
