WITH requests AS (
    SELECT request_id, kind, meter_id,
        coalesce(page_limit, 1000) AS size, coalesce(page_offset, 0) AS skipped,
        CASE WHEN coalesce(start_date, '') = '' THEN DATE '0001-01-01'
            ELSE $iso_date(start_date) END AS first_day,
        CASE WHEN coalesce(end_date, '') = '' THEN DATE '9999-12-31'
            ELSE $iso_date(end_date) END AS last_day,
        first_day IS NULL OR last_day IS NULL OR CASE kind
            WHEN 'readings' THEN size NOT BETWEEN 1 AND 100000 OR skipped < 0
            ELSE meter_id IS NULL OR start_date IS NULL OR end_date IS NULL END AS is_invalid
    FROM analysis_requests
    WHERE kind IN ('averages', 'peaks', 'categories', 'daily', 'readings')
), stored AS (
    SELECT false AS is_rollup, meter_id AS owner, reading_ts::DATE AS day, count(*) AS n
    FROM readings GROUP BY ALL
    UNION ALL SELECT true, meter_id, reading_day, 1 FROM analytics_daily
), matched AS (
    SELECT request_id, sum(n)::BIGINT AS n, count(DISTINCT day) AS days
    FROM requests JOIN stored ON is_rollup = (kind = 'daily') AND owner = coalesce(meter_id, owner)
    WHERE NOT is_invalid AND day BETWEEN first_day AND last_day
    GROUP BY 1
)
SELECT request_id, kind,
    CASE WHEN is_invalid THEN 'invalid' WHEN n IS NULL AND kind <> 'readings' THEN 'not_found'
        ELSE 'ok' END AS status,
    coalesce(n, 0) AS matched_rows,
    CASE WHEN n IS NULL THEN 0 WHEN kind IN ('averages', 'daily') THEN days
        WHEN kind = 'readings' THEN least(greatest(n - skipped, 0), size) ELSE 1 END AS answer_rows
FROM requests LEFT JOIN matched USING (request_id)
