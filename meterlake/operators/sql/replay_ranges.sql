WITH dated AS (
    SELECT *,
        CASE WHEN coalesce(start_date, '') = '' THEN DATE '2007-01-01'
            ELSE $iso_date(start_date) END AS first_day,
        CASE WHEN coalesce(end_date, '') = '' THEN first_day + 10
            ELSE $iso_date(end_date) END AS last_day
    FROM replay_requests
)
SELECT request_id, meter_id, dataset_id,
    CASE WHEN first_day <= last_day THEN 'published' WHEN first_day > last_day THEN 'inverted'
        ELSE 'bad_date' END AS status,
    CASE WHEN last_day IS NOT NULL THEN first_day END AS range_start,
    CASE WHEN first_day IS NOT NULL THEN last_day END AS range_end
FROM dated
