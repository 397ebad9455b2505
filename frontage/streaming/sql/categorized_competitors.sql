-- Each competitor once, with its category in the taxonomy and its label.
SELECT competitor_id, property_id, business_type_name, category_name, census_tract, weighted_rating,
       aggregate_sentiment, foot_traffic_proxy, success_category
FROM cleaned_search_results LEFT JOIN type_taxonomy USING (business_type_name)
