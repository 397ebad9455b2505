-- The code of every spelling of a tract.
SELECT DISTINCT raw_tract, census_tract AS code FROM tract_spellings
