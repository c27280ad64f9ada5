SELECT * FROM readings ORDER BY reading_ts, reading_id LIMIT 1000
