SELECT record_id, skipped // 1000 + 1 AS page_no, (skipped % 1000 + 1)::INTEGER AS row_no,
    dataset_id, rec_date, rec_time, $record_measures
FROM (
    SELECT *, row_number() OVER (ORDER BY record_id) - 1 AS skipped
    FROM consumption
    WHERE rec_date BETWEEN DATE '2007-01-01' AND DATE '2007-01-31'
)
