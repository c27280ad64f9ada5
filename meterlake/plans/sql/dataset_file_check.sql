WITH files AS (
    SELECT dataset_id,
        count(*) FILTER (is_data) AS data_lines,
        CASE WHEN count(line_no) > 0 THEN max(missing_columns)
            ELSE 'Date,Time,Global_active_power,Global_reactive_power,Voltage,Global_intensity,'
                || 'Sub_metering_1,Sub_metering_2,Sub_metering_3' END AS missing_columns,
        nullif(count(problem), 0) AS bad_lines,
        min(line_no) FILTER (problem IS NOT NULL) AS first_bad_line,
        count(*) FILTER (is_data AND list_count([$record_measures]) < 7) AS incomplete
    FROM (SELECT DISTINCT dataset_id FROM dataset_lines)
    LEFT JOIN ($parsed_lines) USING (dataset_id)
    GROUP BY 1
)
SELECT dataset_id,
    CASE WHEN missing_columns IS NOT NULL THEN 'missing_columns' WHEN data_lines = 0 THEN 'empty'
        WHEN bad_lines > 0 THEN 'bad_line' ELSE 'loadable' END AS status,
    data_lines, missing_columns, bad_lines, first_bad_line,
    CASE WHEN status = 'loadable' THEN incomplete END AS incomplete_records
FROM files
