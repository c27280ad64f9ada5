SELECT meter_id,
    $rounded_sum(sub_metering_1) AS kitchen,
    $rounded_sum(sub_metering_2) AS laundry,
    $rounded_sum(sub_metering_3) AS water_heater_ac
FROM readings
WHERE $in_data_window(reading_ts)
GROUP BY 1
