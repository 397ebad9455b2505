-- Histograms of five figures of the labelled competitors.
WITH observed AS (
    SELECT unnest(['competitor_count', 'distance_to_station_km', 'weighted_rating', 'business_age',
                   'aggregate_sentiment']) AS feature,
           unnest([20, 20, 30, 30, 30]) AS bins,
           unnest([competitor_count, distance_to_station_km, t.weighted_rating, t.business_age,
                   t.aggregate_sentiment]) AS x
    FROM training_rows t JOIN competitor_details USING (competitor_id)
), edges AS (
    SELECT feature, bins, if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS low, max(x) + margin AS high,
           unnest(range(bins))::INT AS bin_no
    FROM observed WHERE x IS NOT NULL GROUP BY feature, bins
)
SELECT feature, bin_no, low + (high - low) * bin_no / bins AS bin_low,
       low + (high - low) * (bin_no + 1) / bins AS bin_high,
       count(x) FILTER (least(floor((x - low) / (high - low) * bins), bins - 1) = bin_no) AS row_count
FROM edges JOIN observed USING (feature, bins) GROUP BY ALL
