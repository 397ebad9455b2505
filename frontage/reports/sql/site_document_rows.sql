-- Each property with its station, its number of competitors and the five best rated of them.
WITH rivals AS (
    SELECT property_id, count(*) AS found,
           list(competitor_id ORDER BY weighted_rating DESC NULLS LAST, competitor_id)[:5] AS ids,
           list(coalesce(name, '') ORDER BY weighted_rating DESC NULLS LAST, competitor_id)[:5] AS names
    FROM cleaned_search_results GROUP BY property_id
)
SELECT property_id, address, category_name, price, latitude, longitude, nearest_station,
       coalesce(found, 0) AS competitor_count, coalesce(ids, []) AS top_competitor_ids,
       coalesce(names, []) AS top_competitor_names
FROM latest_scrapes LEFT JOIN traffic_figures USING (property_id) LEFT JOIN rivals USING (property_id)
