WITH split AS (
    SELECT dataset_id, line_no, [
        CASE WHEN field LIKE '"%'
            THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
            ELSE field END
        FOR field IN regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
    ] AS fields
    FROM dataset_lines
    WHERE trim(line_text, ' ') <> ''
), headed AS (
    SELECT *, first_value(fields) OVER file AS header, row_number() OVER file > 1 AS is_data, [
        'Date', 'Time', 'Global_active_power', 'Global_reactive_power', 'Voltage',
        'Global_intensity', 'Sub_metering_1', 'Sub_metering_2', 'Sub_metering_3'
    ] AS required
    FROM split
    WINDOW file AS (PARTITION BY dataset_id ORDER BY line_no)
), picked AS (
    SELECT *, [coalesce(fields[list_position(header, name)], '') FOR name IN required] AS t
    FROM headed
)
SELECT dataset_id, line_no, is_data,
    nullif(
        array_to_string([name FOR name IN required IF NOT list_contains(header, name)], ','), ''
    ) AS missing_columns,
    $flexible_date(t[1]) AS rec_date,
    t[2] AS rec_time,
    $number(t[3]) AS global_active_power,
    $number(t[4]) AS global_reactive_power,
    $number(t[5]) AS voltage,
    $number(t[6]) AS global_intensity,
    $number(t[7]) AS sub_metering_1,
    $number(t[8]) AS sub_metering_2,
    $number(t[9]) AS sub_metering_3,
    CASE
        WHEN NOT is_data OR missing_columns IS NOT NULL THEN NULL
        WHEN len(fields) > len(header) THEN 'too_many_fields'
        WHEN rec_date IS NULL THEN 'bad_date'
        WHEN rec_time IN ('', '?') OR length(rec_time) > 20 THEN 'bad_time'
    END AS problem
FROM picked
