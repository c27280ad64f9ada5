SELECT meter_id, reading_ts, message_id, $reading_measures
FROM ($valid_events)
QUALIFY row_number() OVER (PARTITION BY meter_id, reading_ts ORDER BY message_id) = 1
