SELECT meter_id, count(*) AS samples,
    count(*) FILTER (NOT $in_data_window(reading_ts)) AS outside_window,
    count(*) FILTER ($is_zero_filled) AS zero_filled,
    count(*) FILTER (global_active_power < 0) AS negative_power,
    count(*) FILTER (
        0.06 * (sub_metering_1 + sub_metering_2 + sub_metering_3) - global_active_power > 0.0005
    ) AS submeters_exceed,
    count(*) FILTER (reading_ts < previous_ts) AS out_of_order
FROM (
    SELECT *, lag(reading_ts) OVER (PARTITION BY meter_id ORDER BY reading_id) AS previous_ts
    FROM readings
)
GROUP BY 1
