-- Each source's spellings of tracts, and the 11-digit code that each stands for.
WITH texts AS (
    SELECT 'competitor_places' AS source_table, census_tract AS raw_tract FROM competitor_places
    UNION ALL SELECT 'property_demographics', census_tract FROM property_demographics
    UNION ALL SELECT 'tract_areas', geoid FROM tract_areas
), counted AS (
    SELECT source_table, raw_tract, count(*) AS row_count,
           trim(raw_tract, ' ') AS bare, try_cast(trim(raw_tract, ' ') AS DOUBLE) AS number
    FROM texts WHERE raw_tract IS NOT NULL GROUP BY source_table, raw_tract
), coded AS (
    SELECT *, CASE
        WHEN regexp_full_match(bare, '[0-9]+(\.0)?') THEN lpad(regexp_extract(bare, '[0-9]+'), 11, '0')
        WHEN regexp_full_match(bare, '[0-9]+(\.[0-9]+)?[eE]\+?[0-9]+') AND number < 1e11 AND number = floor(number)
            THEN lpad(number::BIGINT::VARCHAR, 11, '0')
    END AS census_tract
    FROM counted
)
SELECT source_table, raw_tract, census_tract, ltrim(census_tract, '0') AS short_tract, row_count FROM coded
