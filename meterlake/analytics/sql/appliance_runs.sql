WITH categories AS (
    SELECT meter_id, reading_ts, unnest(['kitchen', 'laundry', 'water_heater_ac']) AS category,
        unnest([sub_metering_1, sub_metering_2, sub_metering_3]) AS wh
    FROM ($first_readings)
), marked AS (
    SELECT *, lag(wh) OVER in_time >= 5
        AND reading_ts <= lag(reading_ts) OVER in_time + INTERVAL 60 MINUTE AS goes_on
    FROM categories
    WINDOW in_time AS (PARTITION BY meter_id, category ORDER BY reading_ts)
), numbered AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE)
        OVER (PARTITION BY meter_id, category ORDER BY reading_ts) AS run
    FROM marked
    WHERE wh >= 5
)
SELECT meter_id, category, min(reading_ts) AS run_start, max(reading_ts) AS run_end,
    count(*) AS samples, sum(wh) AS energy_wh
FROM numbered
GROUP BY meter_id, category, run
