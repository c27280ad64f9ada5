SELECT dataset_id, count(*) AS record_count,
    min(rec_date) AS first_date, max(rec_date) AS last_date,
    count(*) FILTER (NOT $in_data_window(rec_date)) AS outside_window,
    count(*) - count(moment) AS bad_times,
    count(moment) - count(DISTINCT moment) AS repeated_times,
    count(*) FILTER (present = 0) AS all_missing,
    count(*) FILTER (present BETWEEN 1 AND 6) AS some_missing
FROM (
    SELECT *, rec_date + $time_of_day(rec_time) AS moment, list_count([$record_measures]) AS present
    FROM consumption
)
GROUP BY 1
