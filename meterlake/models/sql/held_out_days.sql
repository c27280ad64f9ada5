SELECT meter_id, reading_day, avg_power AS actual_power,
    lag(avg_power) OVER (PARTITION BY meter_id ORDER BY reading_day) AS naive_power
FROM analytics_daily
QUALIFY count(*) OVER (PARTITION BY meter_id) >= 21
    AND row_number() OVER (PARTITION BY meter_id ORDER BY reading_day DESC) <= 7
