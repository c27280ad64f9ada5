WITH named AS (
    SELECT request_id, requested_at, nullif($trimmed(meter_name), '') AS name
    FROM meter_requests
    WHERE op = 'register'
), judged AS (
    SELECT *, CASE
        WHEN name IS NULL THEN 'blank'
        WHEN length(name) > 100 THEN 'too_long'
        WHEN name IN (SELECT meter_name FROM meters) THEN 'duplicate'
        WHEN row_number() OVER (PARTITION BY name ORDER BY request_id) > 1 THEN 'duplicate'
        ELSE 'created'
    END AS status
    FROM named
)
SELECT request_id, status, name AS meter_name,
    CASE WHEN status = 'created' THEN (SELECT greatest(max(meter_id), 0) FROM meters)
        + row_number() OVER (PARTITION BY status ORDER BY request_id) END AS meter_id,
    CASE WHEN status = 'created' THEN requested_at END AS created_at
FROM judged
