WITH days AS (
    SELECT meter_id, reading_ts::DATE AS reading_day, count(*) AS samples,
        count(DISTINCT date_trunc('minute', reading_ts)) FILTER (NOT $is_zero_filled)
            AS minute_count,
        count(DISTINCT hour(reading_ts)) FILTER (NOT $is_zero_filled) AS hour_count
    FROM readings
    WHERE $in_data_window(reading_ts)
    GROUP BY 1, 2
), calendar AS (
    SELECT meter_id,
        unnest(generate_series(min(reading_day), max(reading_day), INTERVAL 1 DAY))::DATE
            AS reading_day
    FROM days
    GROUP BY 1
)
SELECT meter_id, reading_day, coalesce(samples, 0) AS samples,
    coalesce(minute_count, 0)::INTEGER AS minutes_covered,
    coalesce(hour_count, 0)::INTEGER AS hours_covered
FROM calendar LEFT JOIN days USING (meter_id, reading_day)
