-- Each business as it was last found, with its category in the taxonomy.
SELECT * FROM cleaned_search_results LEFT JOIN type_taxonomy USING (business_type_name)
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY fetched_at DESC, competitor_id DESC) = 1
