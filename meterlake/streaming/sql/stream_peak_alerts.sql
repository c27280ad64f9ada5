SELECT message_id, meter_id, reading_ts, global_active_power,
    greatest(known_peak, max(global_active_power) OVER earlier) AS previous_peak
FROM ($valid_events)
LEFT JOIN (SELECT meter_id, max(peak_power) AS known_peak FROM analytics_daily GROUP BY 1)
    USING (meter_id)
WINDOW earlier AS (
    PARTITION BY meter_id ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY global_active_power > previous_peak
