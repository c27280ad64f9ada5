WITH matched AS (
    SELECT message_id, meter_id, reading_ts,
        min(reading_id) AS same_moment_id,
        min(reading_id) FILTER (event.measures = stored.measures) AS equal_id
    FROM (SELECT *, [$reading_measures] AS measures FROM ($valid_events)) AS event
    LEFT JOIN (SELECT *, [$reading_measures] AS measures FROM readings) AS stored
        USING (meter_id, reading_ts)
    GROUP BY ALL
)
SELECT message_id, meter_id, reading_ts,
    CASE WHEN equal_id IS NOT NULL THEN 'stored' WHEN same_moment_id IS NOT NULL THEN 'conflict'
        ELSE 'new' END AS status,
    coalesce(equal_id, same_moment_id) AS reading_id
FROM matched
