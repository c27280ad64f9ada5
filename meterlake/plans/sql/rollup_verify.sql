SELECT count(*) AS aggregate_rows, count(DISTINCT meter_id) AS meter_count,
    min(reading_day) AS first_day, max(reading_day) AS last_day,
    max(computed_at) AS last_computed_at
FROM analytics_daily
