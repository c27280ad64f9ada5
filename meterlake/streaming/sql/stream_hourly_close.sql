WITH events AS (
    SELECT *, date_trunc('hour', reading_ts) AS hour_start,
        produced_at < hour_start + INTERVAL 3 HOUR AS on_time
    FROM ($valid_events)
)
SELECT meter_id, hour_start,
    count(*) FILTER (on_time) AS samples,
    avg(global_active_power) FILTER (on_time) AS avg_power,
    max(global_active_power) FILTER (on_time) AS peak_power,
    count(*) FILTER (NOT on_time) AS late_samples
FROM events
GROUP BY 1, 2
