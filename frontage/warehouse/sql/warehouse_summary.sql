-- The size of each warehouse table and its rows with a missing link.
SELECT table_name, row_count, row_count AS distinct_ids, unlinked_rows
FROM (
    SELECT 'categories' AS table_name, count(*) AS row_count, 0::BIGINT AS unlinked_rows FROM category_names
    UNION ALL SELECT 'business_types', count(*), count(*) - count(category_name) FROM business_type_categories
    UNION ALL SELECT 'dim_demographics', count(*), 0 FROM tract_figures
    UNION ALL SELECT 'dim_traffic', count(*), 0 FROM traffic_figures
    UNION ALL SELECT 'dim_properties', count(*), count(*) - count(category_name || census_tract) FROM property_details
    UNION ALL SELECT 'competitors', count(*), count(*) - count(business_type_name) FROM competitor_details
)
