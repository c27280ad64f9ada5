WITH bodies AS (
    SELECT request_id, count(*) AS fields, bool_and(is_valid) AS is_valid,
        count(*) FILTER (field IN ('Date', 'Time')) = 2 AS is_dated
    FROM ($body_fields)
    GROUP BY 1
), judged AS (
    SELECT request_id, op, coalesce(fields, 0) AS fields, CASE
        WHEN op <> 'delete' AND (
            (json_valid(body) AND regexp_matches(body, '^\s*\{')) IS NOT TRUE OR NOT is_valid
        ) THEN 'invalid'
        WHEN op = 'insert' AND is_dated AND dataset_id IS NOT NULL THEN 'created'
        WHEN op = 'insert' THEN 'invalid'
        WHEN (record_id IN (SELECT record_id FROM consumption)) IS NOT TRUE THEN 'not_found'
        WHEN min(request_id) FILTER (op = 'delete') OVER (PARTITION BY record_id) < request_id
            THEN 'not_found'
        WHEN op = 'patch' THEN 'updated'
        ELSE 'deleted'
    END AS status
    FROM consumption_requests LEFT JOIN bodies USING (request_id)
    WHERE op IN ('insert', 'patch', 'delete')
)
SELECT request_id, op, status,
    CASE WHEN status IN ('created', 'updated') THEN fields ELSE 0 END::INTEGER AS fields_set
FROM judged
