WITH merged AS ($consumption_change_merge),
    earlier AS ($replayed_from(consumption)),
    later AS ($replayed_from(merged))
SELECT request_id,
    coalesce(origin, 'stored') AS origin,
    coalesce(origin_id, record_id) AS origin_id,
    coalesce(a.meter_id, b.meter_id) AS meter_id,
    CASE WHEN a.meter_id IS NULL THEN 'added' WHEN b.meter_id IS NULL THEN 'removed'
        ELSE 'changed' END AS change_kind,
    a.reading_ts AS old_ts, b.reading_ts,
    b.global_active_power, b.voltage, b.sub_metering_1, b.sub_metering_2, b.sub_metering_3
FROM earlier a FULL JOIN later b USING (request_id, record_id)
LEFT JOIN (SELECT origin, origin_id, record_id FROM merged) USING (record_id)
WHERE a.reading_ts IS DISTINCT FROM b.reading_ts
    OR [a.global_active_power, a.voltage, a.sub_metering_1, a.sub_metering_2, a.sub_metering_3]
    <> [b.global_active_power, b.voltage, b.sub_metering_1, b.sub_metering_2, b.sub_metering_3]
