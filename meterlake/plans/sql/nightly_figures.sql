WITH fresh AS ($daily_rollup_of(readings))
SELECT *, true AS refreshed FROM fresh
UNION ALL
SELECT * EXCLUDE (computed_at), false
FROM analytics_daily ANTI JOIN fresh USING (meter_id, reading_day)
