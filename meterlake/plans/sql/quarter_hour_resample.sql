SELECT meter_id, time_bucket(INTERVAL 15 MINUTE, reading_ts) AS slot_start, count(*) AS samples,
    avg(global_active_power) AS avg_power, min(global_active_power) AS min_power,
    max(global_active_power) AS peak_power, avg(voltage) AS avg_voltage,
    sum(sub_metering_1) AS kitchen_wh, sum(sub_metering_2) AS laundry_wh,
    sum(sub_metering_3) AS water_heater_ac_wh
FROM readings
GROUP BY 1, 2
