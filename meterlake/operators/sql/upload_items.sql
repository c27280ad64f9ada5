WITH bodies AS (
    SELECT upload_id, CASE
        WHEN NOT json_valid(body) THEN NULL
        WHEN regexp_matches(body, '^\s*\[') THEN json_extract(body, '$[*]')::VARCHAR[]
        WHEN body IS NOT NULL THEN [body]
    END AS events
    FROM reading_uploads
), items AS (
    SELECT upload_id, generate_subscripts(events, 1)::INTEGER AS item_no, unnest(events) AS event
    FROM bodies
)
SELECT * FROM ($events_in(items))
