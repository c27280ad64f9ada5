SELECT meter_id, hour(reading_ts)::INTEGER AS hour_of_day, count(*) AS samples,
    avg(global_active_power) AS avg_power,
    avg(global_active_power) FILTER (isodow(reading_ts) <= 5) AS weekday_power,
    avg(global_active_power) FILTER (isodow(reading_ts) > 5) AS weekend_power
FROM readings
WHERE $in_data_window(reading_ts)
GROUP BY 1, 2
