-- A histogram of the number of ratings from 0 to 500.
SELECT bin_no::INT AS bin_no, bin_no * 500 / 30 AS bin_low, (bin_no + 1) * 500 / 30 AS bin_high, count(n) AS row_count,
       count(n) / (SELECT nullif(count(user_ratings_total), 0) FROM training_rows) AS row_share
FROM range(30) bins(bin_no)
LEFT JOIN (SELECT user_ratings_total::BIGINT AS n FROM training_rows WHERE n BETWEEN 0 AND 500)
    ON least(n * 30 // 500, 29) = bin_no
GROUP BY bins.bin_no
