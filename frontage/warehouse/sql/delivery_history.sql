-- What each month's delivery of competitors brought, and the table's size and mean income after it.
WITH dated AS (
    SELECT date_trunc('month', delivered_on)::DATE AS delivery_month, median_household_income,
           date_trunc('month', make_timestamp(epoch_us(fetched_at)))::DATE AS fetch_month
    FROM cleaned_search_results
)
SELECT delivery_month, count(*) AS rows_loaded, count(*) FILTER (fetch_month < delivery_month) AS late_rows,
       (SELECT count(*) FROM dated so_far WHERE so_far.delivery_month <= dated.delivery_month) AS total_rows,
       (SELECT avg(median_household_income) FROM dated so_far
        WHERE so_far.delivery_month <= dated.delivery_month) AS mean_income
FROM dated GROUP BY delivery_month
