SELECT time_bucket(INTERVAL 15 MINUTE, reading_ts) - to_minutes(earlier) AS window_start,
    count(*) AS samples, count(DISTINCT meter_id) AS meter_count,
    avg(global_active_power) AS avg_power, max(global_active_power) AS peak_power
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM ($valid_events))
GROUP BY 1
