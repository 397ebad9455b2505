-- The competitors of each day of fetching and label, apart for those delivered over a week later.
SELECT fetch_day, success_category, count(*) FILTER (delivered_on - fetch_day <= 7) AS on_time_count,
       count(*) FILTER (delivered_on - fetch_day > 7) AS late_count
FROM (SELECT *, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day FROM cleaned_search_results)
GROUP BY fetch_day, success_category
