SELECT date_trunc('month', reading_ts)::DATE AS month_start,
    row_number() OVER (
        PARTITION BY month_start ORDER BY $millionths(global_active_power) / count(*) DESC, meter_id
    )::INTEGER AS place,
    meter_id, meter_name, avg(global_active_power) AS avg_power, count(*) AS samples
FROM readings JOIN meters USING (meter_id)
WHERE $in_data_window(reading_ts)
GROUP BY month_start, meter_id, meter_name
QUALIFY place <= 10
