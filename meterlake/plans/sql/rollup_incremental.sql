WITH events AS (SELECT meter_id, reading_ts, $reading_measures FROM ($valid_events)),
everything AS (SELECT * FROM events UNION ALL BY NAME SELECT * FROM readings),
fresh AS (
    SELECT * FROM ($daily_rollup_of(everything))
    SEMI JOIN ($daily_rollup_of(events)) USING (meter_id, reading_day)
)
SELECT *, true AS refreshed FROM fresh
UNION ALL
SELECT * EXCLUDE (computed_at), false
FROM analytics_daily ANTI JOIN fresh USING (meter_id, reading_day)
