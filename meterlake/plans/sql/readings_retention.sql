WITH archive AS (SELECT * FROM readings WHERE reading_ts < TIMESTAMP '2007-04-01'),
    fresh AS ($daily_rollup_of(archive)),
    figures AS (
        SELECT * FROM fresh
        UNION ALL
        SELECT * EXCLUDE (computed_at)
        FROM analytics_daily ANTI JOIN fresh USING (meter_id, reading_day)
    ),
    places AS (
        SELECT meter_id, reading_ts::DATE AS reading_day,
            count(*) FILTER (reading_ts >= TIMESTAMP '2007-04-01') AS live,
            count(*) - live AS archived
        FROM readings
        GROUP BY 1, 2
    )
SELECT meter_id, reading_day,
    coalesce(live, 0) AS live_rows, coalesce(archived, 0) AS archived_rows,
    avg_power, peak_power, kitchen_wh, laundry_wh, water_heater_ac_wh, samples
FROM places FULL JOIN figures USING (meter_id, reading_day)
