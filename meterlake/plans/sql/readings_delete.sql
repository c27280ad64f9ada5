WITH matches AS (
    SELECT reading_id, request_id FROM readings JOIN reading_requests USING (reading_id)
    WHERE op = 'delete'
    UNION ALL
    SELECT readings.reading_id, request_id FROM readings JOIN reading_requests USING (meter_id)
    WHERE op = 'delete_by_meter'
), removals AS (SELECT reading_id AS removed, min(request_id) AS request_id FROM matches GROUP BY 1)
SELECT request_id, op,
    CASE WHEN op = 'delete' AND count(removed) = 0 THEN 'not_found' ELSE 'deleted' END AS status,
    count(removed) AS deleted
FROM reading_requests LEFT JOIN removals USING (request_id)
WHERE op IN ('delete', 'delete_by_meter')
GROUP BY 1, 2
