WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY reading_ts)
        - row_number() OVER (
            PARTITION BY meter_id, global_active_power, voltage ORDER BY reading_ts
        ) AS island
    FROM ($first_readings)
)
SELECT meter_id, min(reading_ts) AS run_start, max(reading_ts) AS run_end, count(*) AS samples,
    global_active_power, voltage
FROM islands
GROUP BY meter_id, global_active_power, voltage, island
HAVING count(*) >= 10
