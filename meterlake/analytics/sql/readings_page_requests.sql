WITH requests AS (
    SELECT request_id, meter_id,
        coalesce(page_limit, 1000) AS size, coalesce(page_offset, 0)::BIGINT AS skipped,
        CASE WHEN coalesce(start_date, '') = '' THEN DATE '0001-01-01'
            ELSE $iso_date(start_date) END AS first_day,
        CASE WHEN coalesce(end_date, '') = '' THEN DATE '9999-12-31'
            ELSE $iso_date(end_date) END AS last_day
    FROM analysis_requests
    WHERE kind = 'readings' AND size BETWEEN 1 AND 100000 AND skipped >= 0
), matched AS (
    SELECT * FROM requests JOIN readings USING (meter_id)
    WHERE reading_ts::DATE BETWEEN first_day AND last_day
    UNION ALL BY NAME
    SELECT * FROM (SELECT * EXCLUDE (meter_id) FROM requests WHERE meter_id IS NULL)
    JOIN readings ON reading_ts::DATE BETWEEN first_day AND last_day
)
SELECT request_id,
    (row_number() OVER (PARTITION BY request_id ORDER BY reading_ts, reading_id) - skipped)::INTEGER
        AS row_no,
    reading_id, meter_id, reading_ts, $reading_measures
FROM matched
QUALIFY row_no BETWEEN 1 AND size
