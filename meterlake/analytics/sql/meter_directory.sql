SELECT meter_id, row_number() OVER (ORDER BY meter_id) AS list_no, meter_name,
    replace(strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS created_text,
    count(reading_id) AS reading_count, min(reading_ts) AS first_ts, max(reading_ts) AS last_ts,
    last(global_active_power ORDER BY reading_ts, reading_id) AS last_power
FROM meters LEFT JOIN readings USING (meter_id)
GROUP BY meter_id, meter_name, created_at
