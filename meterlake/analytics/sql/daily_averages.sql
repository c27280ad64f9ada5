SELECT meter_id, reading_ts::DATE AS reading_day, $rounded_mean(global_active_power) AS avg_power
FROM readings
WHERE $in_data_window(reading_ts)
GROUP BY 1, 2
