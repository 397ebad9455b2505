-- Properties, prices, traffic and competition by city, by state and overall.
WITH sites AS (
    SELECT profile.*, coalesce(nullif(upper(trim(state, ' ')), ''), '(unknown)') AS region,
           coalesce(nullif(lower(trim(city, ' ')), ''), '(unknown)') AS town
    FROM market_profiles profile JOIN latest_scrapes USING (property_id)
)
SELECT CASE WHEN region IS NULL THEN 'all' WHEN town IS NULL THEN 'state' ELSE 'city' END AS area_level,
       coalesce(region, '(all)') AS state, coalesce(town, '(all)') AS city, count(*) AS property_count,
       count(*) FILTER (has_competitors = 1) AS with_competitors,
       count(*) FILTER (has_competitors = 0) AS without_competitors,
       coalesce(sum(competitor_count), 0)::BIGINT AS competitor_count, median(price_per_sqft) AS median_price_per_sqft,
       avg(total_aadt) AS mean_total_aadt, avg(foot_traffic_proxy) AS mean_foot_traffic_proxy
FROM sites GROUP BY ROLLUP (region, town)
