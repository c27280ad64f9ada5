SELECT meter_id, date_trunc('hour', reading_ts) AS hour_start, avg(global_active_power) AS meter_kw
FROM readings
WHERE $in_data_window(reading_ts)
GROUP BY 1, 2
