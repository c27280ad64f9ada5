SELECT request_id, reading_id, reading_ts IS NOT NULL AS found,
    readings.meter_id, reading_ts, $reading_measures
FROM reading_requests LEFT JOIN readings USING (reading_id)
WHERE op = 'fetch'
