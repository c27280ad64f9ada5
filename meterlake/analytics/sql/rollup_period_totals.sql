SELECT coalesce(meter_id::VARCHAR, 'fleet') AS meter_label, coalesce(period, 'all') AS period_label,
    count(*) AS meter_days, sum(avg_power * samples) / nullif(sum(samples), 0) AS avg_power,
    max(peak_power) AS peak_power, sum(kitchen_wh) AS kitchen_wh, sum(laundry_wh) AS laundry_wh,
    sum(water_heater_ac_wh) AS water_heater_ac_wh, sum(samples)::BIGINT AS samples
FROM (SELECT *, strftime(reading_day, '%Y-%m') AS period FROM analytics_daily)
GROUP BY CUBE (meter_id, period)
HAVING count(*) > 0
