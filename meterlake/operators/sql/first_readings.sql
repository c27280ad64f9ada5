SELECT * FROM readings
QUALIFY row_number() OVER (PARTITION BY meter_id, reading_ts ORDER BY reading_id) = 1
