-- The properties with and without competitors.
SELECT has_competitors, count(*) AS property_count, count(*) / sum(count(*)) OVER () AS label_share,
       (row_number() OVER (ORDER BY count(*) DESC, has_competitors))::INT AS frequency_rank
FROM market_profiles GROUP BY has_competitors
