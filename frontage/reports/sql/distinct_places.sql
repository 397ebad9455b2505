-- The exact number of different businesses found per category, in each month and up to it.
WITH sightings AS (
    SELECT coalesce(category_name, 'unmapped') AS category_name, place_id,
           date_trunc('month', make_timestamp(epoch_us(fetched_at)))::DATE AS fetch_month
    FROM competitor_places LEFT JOIN type_taxonomy ON business_type_name = lower(trim(type, ' '))
)
SELECT category_name, fetch_month, count(*) AS row_count, count(DISTINCT place_id) AS places_in_month,
       (SELECT count(DISTINCT place_id) FROM sightings earlier
        WHERE earlier.category_name = now.category_name AND earlier.fetch_month <= now.fetch_month) AS places_to_date
FROM sightings now GROUP BY category_name, fetch_month
