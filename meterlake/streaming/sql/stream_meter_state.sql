SELECT meter_id, meter_name, message_id, reading_ts, global_active_power, voltage,
    count(*) OVER (PARTITION BY meter_id) AS event_count
FROM ($valid_events) LEFT JOIN meters USING (meter_id)
WHERE $in_data_window(reading_ts)
QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY reading_ts DESC, message_id DESC) = 1
