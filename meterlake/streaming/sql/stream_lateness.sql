WITH events AS (
    SELECT meter_id, epoch_us(produced_at) - epoch_us(reading_ts) AS delay,
        max(epoch_us(reading_ts)) OVER (PARTITION BY meter_id ORDER BY message_id)
            - epoch_us(reading_ts) AS behind
    FROM ($valid_events)
    WHERE $in_data_window(reading_ts)
)
SELECT meter_id, count(*) AS event_count, count(*) FILTER (behind > 0) AS behind_count,
    max(behind) / 1e6 AS max_behind_seconds, max(delay) / 1e6 AS max_delay_seconds
FROM events
GROUP BY 1
