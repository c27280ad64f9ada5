SELECT meter_id, count(reading_ts) AS reading_count, count(reading_day) AS rollup_rows,
    min(reading_ts) AS first_ts, max(reading_ts) AS last_ts
FROM (SELECT * FROM readings UNION ALL BY NAME SELECT * FROM analytics_daily)
ANTI JOIN meters USING (meter_id)
GROUP BY 1
