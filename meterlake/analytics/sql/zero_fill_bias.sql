SELECT meter_id, reading_ts::DATE AS reading_day, count(*) AS samples,
    count(*) FILTER ($is_zero_filled) AS zero_filled,
    avg(global_active_power) AS avg_power,
    avg(global_active_power) FILTER (NOT $is_zero_filled) AS measured_avg_power
FROM readings
GROUP BY 1, 2
HAVING zero_filled > 0
