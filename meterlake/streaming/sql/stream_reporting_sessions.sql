WITH marked AS (
    SELECT *, reading_ts > lag(reading_ts) OVER in_time + INTERVAL 90 MINUTE AS is_after_gap
    FROM ($valid_events)
    WINDOW in_time AS (PARTITION BY meter_id ORDER BY reading_ts)
), numbered AS (
    SELECT *, count(*) FILTER (is_after_gap) OVER (PARTITION BY meter_id ORDER BY reading_ts) AS n
    FROM marked
)
SELECT meter_id, min(reading_ts) AS session_start, max(reading_ts) AS session_end,
    count(*) AS samples, max(global_active_power) AS peak_power
FROM numbered
GROUP BY meter_id, n
