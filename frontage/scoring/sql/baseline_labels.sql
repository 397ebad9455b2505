-- Each property's label probabilities: its competitors' label shares, with one of each added.
WITH shares AS (
    SELECT property_id, count(competitor_id) AS competitor_count,
           (count(*) FILTER (success_category = 'Not Successful') + 1) / (competitor_count + 3) AS not_successful_prob,
           (count(*) FILTER (success_category = 'Potential') + 1) / (competitor_count + 3) AS potential_prob,
           (count(*) FILTER (success_category = 'Successful') + 1) / (competitor_count + 3) AS successful_prob
    FROM (SELECT DISTINCT property_id FROM property_listings) LEFT JOIN cleaned_search_results USING (property_id)
    GROUP BY property_id
)
SELECT *, CASE WHEN not_successful_prob >= greatest(potential_prob, successful_prob) THEN 'Not Successful'
               WHEN potential_prob >= successful_prob THEN 'Potential' ELSE 'Successful' END AS success_prediction,
       greatest(not_successful_prob, potential_prob, successful_prob) AS prob_of_predicted_label
FROM shares
