SELECT request_id, kind, meter_id,
    CASE WHEN start_date = '' THEN DATE '0001-01-01' ELSE $iso_date(start_date) END AS first_day,
    CASE WHEN end_date = '' THEN DATE '9999-12-31' ELSE $iso_date(end_date) END AS last_day
FROM analysis_requests
