WITH deletions AS (
    SELECT meter_id, max(requested_at) AS until FROM meter_requests WHERE op = 'delete' GROUP BY 1
), facts AS (
    SELECT meter_id, 'meter' AS source FROM meters
    UNION ALL BY NAME SELECT meter_id, 'reading' AS source FROM readings
    UNION ALL BY NAME
    SELECT meter_id, 'event' AS source, message_id, produced_at FROM ($valid_events)
), judged AS (
    SELECT *, until IS NULL OR coalesce(produced_at > until, false) AS stays
    FROM facts LEFT JOIN deletions USING (meter_id)
)
SELECT meter_id,
    bool_or(source = 'meter' AND stays) AS registered,
    count(*) FILTER (source = 'reading' AND stays) AS stored_left,
    count(*) FILTER (source = 'event' AND stays) AS ingested_left,
    count(*) FILTER (source <> 'meter' AND NOT stays) AS removed,
    min(message_id) FILTER (stays) AS first_message_id
FROM judged
GROUP BY 1
