WITH counted AS (
    SELECT upload_id, count(item_no)::INTEGER AS items,
        min(item_no) FILTER (reason IS NOT NULL) AS first_bad,
        bool_or(json_valid(body) IS NOT TRUE OR (reason = 'not_object' AND trim(event) <> 'null'))
            AS is_malformed
    FROM reading_uploads LEFT JOIN ($upload_items) USING (upload_id)
    GROUP BY 1
)
SELECT upload_id,
    CASE WHEN is_malformed THEN 'not_events' WHEN first_bad > 0 THEN 'bad_item'
        ELSE 'accepted' END AS status,
    CASE WHEN status = 'accepted' THEN items ELSE 0 END AS accepted,
    CASE WHEN status = 'bad_item' THEN first_bad END AS bad_item
FROM counted
