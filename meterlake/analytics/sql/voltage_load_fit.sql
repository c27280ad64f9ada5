SELECT meter_id, count(*) AS samples,
    regr_intercept(voltage, global_active_power) AS idle_voltage,
    regr_slope(voltage, global_active_power) AS volts_per_kw,
    CASE WHEN min(voltage) < max(voltage)
        THEN regr_r2(voltage, global_active_power) END AS r_squared
FROM readings
WHERE voltage BETWEEN 207 AND 253 AND global_active_power >= 0
GROUP BY 1
HAVING count(*) >= 30 AND count(DISTINCT global_active_power) >= 2
