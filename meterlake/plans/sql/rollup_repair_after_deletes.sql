WITH lost AS (
    SELECT * FROM readings
    WHERE reading_id IN (SELECT reading_id FROM reading_requests WHERE op = 'delete')
        OR meter_id IN (SELECT meter_id FROM reading_requests WHERE op = 'delete_by_meter')
), kept AS (SELECT * FROM readings ANTI JOIN lost USING (reading_id))
SELECT meter_id, reading_day,
    CASE WHEN fresh.samples > 0 THEN 'recomputed' ELSE 'removed' END AS outcome,
    computed_at IS NOT NULL AS had_row,
    gone.samples AS deleted,
    fresh.avg_power, fresh.peak_power, fresh.kitchen_wh, fresh.laundry_wh, fresh.water_heater_ac_wh,
    coalesce(fresh.samples, 0) AS samples
FROM ($daily_rollup_of(lost)) AS gone
LEFT JOIN ($daily_rollup_of(kept)) AS fresh USING (meter_id, reading_day)
LEFT JOIN analytics_daily USING (meter_id, reading_day)
