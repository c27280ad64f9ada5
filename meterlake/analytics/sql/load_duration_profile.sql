SELECT meter_id, count(*) AS samples,
    quantile_cont(global_active_power, 0.05) AS base_power,
    quantile_cont(global_active_power, 0.5) AS median_power,
    quantile_cont(global_active_power, 0.95) AS high_power,
    max(global_active_power) AS peak_power,
    CASE WHEN peak_power > 0 THEN avg(global_active_power) / peak_power END AS load_factor
FROM readings
WHERE NOT $is_zero_filled
GROUP BY 1
