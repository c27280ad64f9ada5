SELECT grain, date_trunc(grain, reading_ts)::DATE AS period_start, count(*) AS samples,
    count(DISTINCT meter_id) AS active_meters
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM readings)
GROUP BY 1, 2
