-- The property dimension, apart from its hashed category id.
SELECT scrape.* EXCLUDE (fetched_at, delivered_on), census_tract, census_tract::BIGINT AS demographic_id
FROM latest_scrapes scrape LEFT JOIN current_census_lookups USING (property_id)
