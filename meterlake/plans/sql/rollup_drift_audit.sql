SELECT meter_id, reading_day,
    CASE WHEN s.samples IS NULL THEN 'missing' WHEN f.samples IS NULL THEN 'orphan'
        ELSE 'stale' END AS drift,
    s.samples AS stored_samples, f.samples AS fresh_samples,
    s.avg_power AS stored_avg_power, f.avg_power AS fresh_avg_power
FROM analytics_daily AS s
FULL JOIN ($daily_rollup_of(readings)) AS f USING (meter_id, reading_day)
WHERE s.samples IS DISTINCT FROM f.samples OR greatest(
    abs(s.avg_power - f.avg_power), abs(s.peak_power - f.peak_power),
    abs(s.kitchen_wh - f.kitchen_wh), abs(s.laundry_wh - f.laundry_wh),
    abs(s.water_heater_ac_wh - f.water_heater_ac_wh)
) > 1e-6
