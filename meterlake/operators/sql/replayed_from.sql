SELECT request_id, record_id, meter_id::VARCHAR AS msg_key, meter_id, reading_ts,
    coalesce(global_active_power, 0) AS global_active_power,
    coalesce(voltage, 0) AS voltage,
    coalesce(sub_metering_1, 0) AS sub_metering_1,
    coalesce(sub_metering_2, 0) AS sub_metering_2,
    coalesce(sub_metering_3, 0) AS sub_metering_3
FROM ($replay_ranges)
JOIN (SELECT *, rec_date + $time_of_day(rec_time) AS reading_ts FROM ARG) USING (dataset_id)
WHERE rec_date BETWEEN range_start AND range_end AND reading_ts IS NOT NULL
