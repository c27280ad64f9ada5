SELECT message_id, meter_id, reading_ts, $reading_measures FROM ($valid_events)
