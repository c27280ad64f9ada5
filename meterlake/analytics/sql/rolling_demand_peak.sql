WITH demands AS (
    SELECT meter_id, date_trunc('month', reading_ts)::DATE AS month_start, reading_ts,
        avg(global_active_power) OVER last_hour AS demand, count(*) OVER last_hour AS samples
    FROM readings
    WINDOW last_hour AS (
        PARTITION BY meter_id ORDER BY epoch_us(reading_ts)
        RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW
    )
)
SELECT meter_id, month_start, peak_demand, min(reading_ts) AS peak_ts,
    arg_min(samples, reading_ts) AS samples
FROM (SELECT *, max(demand) OVER (PARTITION BY meter_id, month_start) AS peak_demand FROM demands)
WHERE demand >= peak_demand - 1e-9
GROUP BY 1, 2, 3
