-- The label of every competitor.
SELECT competitor_id, success_category,
       CASE success_category WHEN 'Successful' THEN 2 WHEN 'Potential' THEN 1 ELSE 0 END AS success_code
FROM cleaned_search_results
