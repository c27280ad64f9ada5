WITH requests AS (
    SELECT 'replay' AS request_source, * FROM replay_requests
    UNION ALL BY NAME
    SELECT 'analysis' AS request_source, * FROM analysis_requests
), texts AS (
    SELECT request_source, request_id, $trimmed(start_date) AS s, $trimmed(end_date) AS e
    FROM requests
)
SELECT request_source, request_id, CASE
    WHEN (s <> '' AND first_day IS NULL) OR (e <> '' AND last_day IS NULL) THEN 'bad_date'
    WHEN NOT $in_data_window(first_day) OR NOT $in_data_window(last_day) THEN 'outside'
    WHEN first_day > last_day THEN 'inverted'
    ELSE 'ok'
END AS verdict
FROM (SELECT *, $iso_date(s) AS first_day, $iso_date(e) AS last_day FROM texts)
