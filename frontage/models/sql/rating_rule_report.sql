-- Precision, recall and F1 of guessing each competitor's label from its rating alone.
WITH guessed AS (
    SELECT success_category AS truth,
           CASE WHEN rating >= 4.4 THEN 'Successful' WHEN rating >= 3.5 THEN 'Potential'
                ELSE 'Not Successful' END AS guess
    FROM training_rows
), per_label AS (
    SELECT report_line,
           coalesce((SELECT avg((truth = guess)::INT) FROM guessed WHERE guess = report_line), 0) AS p,
           coalesce((SELECT avg((truth = guess)::INT) FROM guessed WHERE truth = report_line), 0) AS r,
           (SELECT count(*) FROM guessed WHERE truth = report_line) AS n
    FROM unnest(['Not Successful', 'Potential', 'Successful']) names(report_line)
), scored AS (
    SELECT report_line, p, r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, n FROM per_label
)
SELECT report_line, p AS precision_score, r AS recall_score, f AS f1_score, n::BIGINT AS support,
       (SELECT coalesce(avg((truth = guess)::INT), 0) FROM guessed) AS accuracy
FROM (
    SELECT * FROM scored
    UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n) FROM scored
    UNION ALL SELECT 'weighted avg', sum(COLUMNS('^[prf]$') * n) / greatest(sum(n), 1), sum(n) FROM scored
)
