SELECT hour_start, count(meter_id) AS meter_count, sum(meter_kw) AS total_kw,
    max(meter_kw) AS max_meter_kw
FROM range(TIMESTAMP '2007-01-01', TIMESTAMP '2007-07-01', INTERVAL 1 HOUR) AS calendar (hour_start)
LEFT JOIN ($hourly_loads) USING (hour_start)
GROUP BY 1
