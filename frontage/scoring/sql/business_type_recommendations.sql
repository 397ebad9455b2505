-- The three types with the best record in each property's county, among those that it has no competitor of.
WITH records AS (
    SELECT left(census_tract, 5) AS county, business_type_name, count(*) AS evidence_count,
           (count(*) FILTER (success_category = 'Successful') + 1) / (count(*) + 3) AS success_rate
    FROM cleaned_search_results JOIN business_type_categories USING (business_type_name)
    WHERE category_name IS NOT NULL GROUP BY ALL
)
SELECT property_id,
       (row_number() OVER (PARTITION BY property_id ORDER BY success_rate DESC, business_type_name))::INT AS type_rank,
       business_type_name, evidence_count, success_rate
FROM property_details JOIN records ON left(census_tract, 5) = county
ANTI JOIN cleaned_search_results USING (property_id, business_type_name)
QUALIFY type_rank <= 3
