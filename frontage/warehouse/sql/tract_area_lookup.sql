-- The largest readable area of each tract.
SELECT code AS census_tract, max(area) AS area_sq_miles, count(*) AS source_rows, count(area) AS valid_rows
FROM (
    SELECT code, try_cast(trim(area_sq_miles, ' ') AS DOUBLE) AS number,
           CASE WHEN regexp_full_match(area_sq_miles, ' *[0-9.eE+-]+ *') AND isfinite(number) AND number > 0
                THEN number END AS area
    FROM tract_areas JOIN tract_codes ON geoid = raw_tract
)
WHERE code IS NOT NULL GROUP BY code
