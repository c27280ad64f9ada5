SELECT upload_id, item_no, meter_id::VARCHAR AS msg_key, meter_id, reading_ts, $reading_measures
FROM ($upload_items)
QUALIFY count(reason) OVER (PARTITION BY upload_id) = 0
