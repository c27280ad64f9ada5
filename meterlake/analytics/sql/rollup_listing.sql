SELECT * FROM analytics_daily ORDER BY meter_id, reading_day
