-- The properties after merging the deliveries from October 2024 on into the earlier ones.
SELECT property_id, price, square_foot, price_per_sqft, size_category, category_name, fetched_at,
       CASE WHEN kept IS NULL THEN 'inserted' WHEN offered IS NULL THEN 'untouched'
            WHEN offered > kept THEN 'updated' ELSE 'stale' END AS merge_action
FROM latest_scrapes JOIN (
    SELECT property_id, max(fetched_at) FILTER (delivered_on < '2024-10-01') AS kept,
           max(fetched_at) FILTER (delivered_on >= '2024-10-01') AS offered
    FROM property_listings GROUP BY property_id
) USING (property_id)
