WITH facts AS (
    SELECT meter_id,
        count(*) FILTER (source = 'reading') AS stored,
        bool_or(source = 'meter') AS was_registered,
        bool_or(source = 'request') AS is_named
    FROM (
        SELECT meter_id, 'reading' AS source FROM readings
        UNION ALL SELECT meter_id, 'meter' FROM meters
        UNION ALL SELECT meter_id, 'request' FROM meter_requests WHERE op = 'delete'
    )
    WHERE meter_id IS NOT NULL
    GROUP BY 1
)
SELECT meter_id,
    CASE WHEN NOT is_named THEN 'kept' WHEN was_registered THEN 'deleted'
        ELSE 'not_found' END AS status,
    CASE WHEN is_named THEN stored ELSE 0 END AS readings_deleted,
    stored - readings_deleted AS readings_left,
    was_registered AND NOT is_named AS registered
FROM facts
