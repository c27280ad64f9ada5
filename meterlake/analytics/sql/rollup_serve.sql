SELECT request_id, meter_id, reading_day, avg_power, peak_power,
    kitchen_wh, laundry_wh, water_heater_ac_wh, samples
FROM ($analysis_ranges) JOIN analytics_daily USING (meter_id)
WHERE kind = 'daily' AND reading_day BETWEEN first_day AND last_day
