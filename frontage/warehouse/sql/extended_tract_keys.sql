-- The tract keys after a first load up to April 2024 and a second load of the rest.
SELECT code AS census_tract, min(fetched_at) >= TIMESTAMPTZ '2024-04-01 00:00:00+00' AS is_new,
       if(is_new, NULL, code::BIGINT) AS first_load_id, code::BIGINT AS demographic_id
FROM property_demographics JOIN tract_codes ON census_tract = raw_tract
WHERE code IS NOT NULL GROUP BY code
