WITH marked AS (
    SELECT *, CASE WHEN voltage < 207 THEN 'sag' WHEN voltage > 253 THEN 'swell' END AS kind,
        kind = lag(kind) OVER in_time
            AND reading_ts <= lag(reading_ts) OVER in_time + INTERVAL 60 MINUTE AS goes_on
    FROM readings
    WHERE voltage <> 0
    WINDOW in_time AS (PARTITION BY meter_id ORDER BY reading_ts, reading_id)
), numbered AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE)
        OVER (PARTITION BY meter_id ORDER BY reading_ts, reading_id) AS episode
    FROM marked
    WHERE kind IS NOT NULL
)
SELECT first(reading_id ORDER BY reading_ts, reading_id) AS first_reading_id, meter_id, kind,
    min(reading_ts) AS episode_start, max(reading_ts) AS episode_end, count(*) AS samples,
    CASE kind WHEN 'sag' THEN min(voltage) ELSE max(voltage) END AS extreme_voltage
FROM numbered
GROUP BY meter_id, kind, episode
