-- The success of each category's businesses by quarter of income and of road traffic.
WITH cuts AS (
    SELECT quantile_cont(median_household_income, [0.25, 0.5, 0.75]) AS incomes,
           quantile_cont(total_aadt, [0.25, 0.5, 0.75]) AS traffics
    FROM training_rows
)
SELECT category_name,
       if(median_household_income IS NULL, 0, 1 + len([q FOR q IN incomes IF q < median_household_income]))::INT
           AS income_band,
       if(total_aadt IS NULL, 0, 1 + len([q FOR q IN traffics IF q < total_aadt]))::INT AS traffic_band,
       count(*) AS competitor_count, avg((success_category = 'Successful')::INT) AS successful_share,
       avg((success_category = 'Potential')::INT) AS potential_share, avg(weighted_rating) AS mean_weighted_rating
FROM training_rows, cuts GROUP BY category_name, income_band, traffic_band
