-- The nulls in each column of the competitor table and of the property profile.
WITH filled AS (
    SELECT * FROM (
        SELECT 'competitors' AS dataset, count(*) AS row_count, count(COLUMNS(*)),
               count(business_type_name) AS business_type_id
        FROM competitor_details
    ) UNPIVOT (known FOR column_name IN (COLUMNS(* EXCLUDE (dataset, row_count))))
    UNION ALL
    SELECT * FROM (SELECT 'properties' AS dataset, count(*) AS row_count, count(COLUMNS(*)) FROM market_profiles)
    UNPIVOT (known FOR column_name IN (COLUMNS(* EXCLUDE (dataset, row_count))))
)
SELECT dataset, column_name, row_count, row_count - known AS null_count FROM filled
