SELECT reading_id, meter_id::VARCHAR AS msg_key,
    row_number() OVER (PARTITION BY meter_id ORDER BY reading_ts, reading_id) AS key_position,
    reading_ts, $reading_measures
FROM readings
