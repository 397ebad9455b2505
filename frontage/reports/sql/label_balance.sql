-- How the labelled competitors divide among the labels.
SELECT success_category, count(*) AS competitor_count, count(*) / sum(count(*)) OVER () AS label_share,
       (row_number() OVER (ORDER BY count(*) DESC, success_category))::INT AS frequency_rank
FROM training_rows GROUP BY success_category
