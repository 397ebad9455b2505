-- Histograms of competitor density and market saturation.
WITH observed AS (
    SELECT unnest(['competitor_density', 'market_saturation_index']) AS feature, unnest([30, 20]) AS bins,
           unnest([competitor_density, market_saturation_index]) AS x, competitor_count
    FROM saturation
), edges AS (
    SELECT feature, bins, if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS low, max(x) + margin AS high,
           unnest(range(bins))::INT AS bin_no
    FROM observed GROUP BY feature, bins
), placed AS (
    SELECT *, least(floor((x - low) / (high - low) * bins), bins - 1) = bin_no AS inside
    FROM edges JOIN observed USING (feature, bins)
)
SELECT feature, bin_no, low + (high - low) * bin_no / bins AS bin_low,
       low + (high - low) * (bin_no + 1) / bins AS bin_high,
       count(*) FILTER (inside) AS property_count,
       count(*) FILTER (inside AND competitor_count > 0) AS with_competitors,
       count(*) FILTER (inside AND competitor_count = 0) AS without_competitors
FROM placed GROUP BY ALL
