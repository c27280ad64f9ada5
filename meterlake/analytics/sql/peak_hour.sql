SELECT meter_id, hour(reading_ts)::INTEGER AS peak_hour,
    $rounded_mean(global_active_power) AS avg_power
FROM readings
WHERE $in_data_window(reading_ts)
GROUP BY 1, 2
QUALIFY row_number() OVER (
    PARTITION BY meter_id ORDER BY $millionths(global_active_power) / count(*) DESC, min(reading_ts)
) = 1
