WITH loaded AS ($loadable_lines), files AS (
    SELECT dataset_id, min(line_no) AS first_line, max(line_no) - min(line_no) + 1 AS span
    FROM loaded
    GROUP BY 1
), id_ranges AS (
    SELECT *, (SELECT greatest(max(record_id), 0) FROM consumption)
        + sum(span) OVER (ORDER BY dataset_id) - span + 1 AS first_id
    FROM files
), records AS (
    SELECT dataset_id, (first_id + line_no - first_line)::BIGINT AS record_id, rec_date, rec_time,
        $record_measures
    FROM loaded JOIN id_ranges USING (dataset_id)
    UNION ALL BY NAME
    SELECT * FROM consumption ANTI JOIN files USING (dataset_id)
)
SELECT dataset_id, row_number() OVER (PARTITION BY dataset_id ORDER BY record_id) AS row_no,
    record_id, rec_date, rec_time, $record_measures
FROM records
