WITH kept AS (
    SELECT meter_id, reading_ts, arg_min(global_active_power, reading_id) AS power
    FROM readings
    WHERE $in_data_window(reading_ts) AND NOT $is_zero_filled AND global_active_power >= 0
    GROUP BY 1, 2
), measured AS (
    SELECT meter_id, date_trunc('hour', reading_ts) AS hour_start, count(*) AS n, avg(power) AS kwh
    FROM kept
    GROUP BY 1, 2
), hours AS (
    SELECT meter_id,
        unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM measured
    GROUP BY 1
), framed AS (
    SELECT *,
        last_value(kwh IGNORE NULLS) OVER past AS kwh_before,
        last_value(kwh IGNORE NULLS) OVER future AS kwh_after,
        date_diff('hour', max(hour_start) FILTER (n > 0) OVER past, hour_start) AS since,
        date_diff('hour', hour_start, min(hour_start) FILTER (n > 0) OVER future) AS until,
        avg(kwh) OVER (PARTITION BY meter_id, hour(hour_start)) AS profile,
        avg(kwh) OVER (PARTITION BY meter_id) AS average
    FROM hours LEFT JOIN measured USING (meter_id, hour_start)
    WINDOW past AS (PARTITION BY meter_id ORDER BY hour_start),
        future AS (PARTITION BY meter_id ORDER BY hour_start DESC)
)
SELECT meter_id, hour_start, coalesce(n, 0) AS samples,
    CASE WHEN n > 0 THEN 'measured' WHEN since + until <= 3 THEN 'interpolated'
        WHEN profile IS NOT NULL THEN 'profile' ELSE 'average' END AS basis,
    CASE basis WHEN 'interpolated' THEN (kwh_before * until + kwh_after * since) / (since + until)
        ELSE coalesce(kwh, profile, average) END AS energy_kwh
FROM framed
