-- The ten smallest tract codes of the competitors, of the area file, and of the competitors that it lacks.
WITH found AS (SELECT DISTINCT census_tract FROM tract_spellings WHERE source_table = 'competitor_places'),
measured AS (SELECT DISTINCT census_tract FROM tract_spellings WHERE source_table = 'tract_areas'),
lists AS (
    SELECT 'competitors' AS list_name, census_tract FROM found
    UNION ALL SELECT 'areas', census_tract FROM measured
    UNION ALL SELECT 'unmatched', census_tract FROM (SELECT * FROM found EXCEPT SELECT * FROM measured)
)
SELECT list_name, (row_number() OVER (PARTITION BY list_name ORDER BY census_tract))::INT AS list_rank, census_tract
FROM lists WHERE census_tract IS NOT NULL QUALIFY list_rank <= 10
