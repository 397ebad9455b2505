-- The competitor measures after a run in October 2024 and another in February 2025.
WITH listed AS (
    SELECT property_id, min(delivered_on) < '2024-10-01' AS was_seen,
           TIMESTAMPTZ '2024-10-01 00:00:00+00' AS first_run, TIMESTAMPTZ '2025-02-01 00:00:00+00' AS second_run
    FROM property_listings GROUP BY property_id
)
SELECT property_id, count(competitor_id) AS competitor_count,
       coalesce(avg(aggregate_sentiment), 0) AS avg_competitor_sentiment,
       if(was_seen, first_run, second_run) AS created_at,
       if(was_seen AND count(*) FILTER (delivered_on >= '2024-10-01') = 0, first_run, second_run) AS updated_at
FROM listed LEFT JOIN cleaned_search_results USING (property_id)
GROUP BY property_id, was_seen, first_run, second_run
