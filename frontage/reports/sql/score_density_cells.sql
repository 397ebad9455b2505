-- The scored properties on a grid of up to 20 by 20 quantile cells, by competitor density and raw business score.
WITH shown AS (
    SELECT competitor_density AS x, business_score AS y, category_fit_score,
           (rank() OVER (ORDER BY x) - 1) * 20 // count(*) OVER () AS across,
           (rank() OVER (ORDER BY y) - 1) * 20 // count(*) OVER () AS up
    FROM saturation JOIN suitability USING (property_id) JOIN category_fit USING (property_id)
    WHERE business_score IS NOT NULL
), density_axis AS (
    SELECT across, (row_number() OVER (ORDER BY across) - 1)::INT AS density_cell, min(x) AS density_from,
           coalesce(lead(min(x)) OVER (ORDER BY across), max(x)) AS density_to
    FROM shown GROUP BY across
), score_axis AS (
    SELECT up, (row_number() OVER (ORDER BY up) - 1)::INT AS score_cell, min(y) AS score_from,
           coalesce(lead(min(y)) OVER (ORDER BY up), max(y)) AS score_to
    FROM shown GROUP BY up
)
SELECT density_cell, score_cell, density_from, density_to, score_from, score_to,
       count(*) AS property_count, avg(x) AS mean_competitor_density, avg(y) AS mean_business_score,
       avg(category_fit_score) AS mean_category_fit_score
FROM shown JOIN density_axis USING (across) JOIN score_axis USING (up) GROUP BY ALL
