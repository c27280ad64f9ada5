WITH texts AS (
    SELECT *, CASE WHEN json_valid(event) AND regexp_matches(event, '^\s*\{')
        THEN json_extract_string(event, [
            'meter_id', 'timestamp', 'global_active_power', 'voltage',
            'sub_metering_1', 'sub_metering_2', 'sub_metering_3'
        ]) END AS t
    FROM ARG
), typed AS (
    SELECT *,
        CASE WHEN $number(t[1]) = floor($number(t[1]))
            THEN TRY_CAST($number_text(t[1]) AS BIGINT) END AS meter_id,
        TRY_CAST(regexp_extract(
            t[2],
            '^(\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)'
                || '(Z|[+-]\d\d(:?\d\d)?)?$',
            1
        ) AS TIMESTAMP) AS reading_ts,
        $number(t[3]) AS global_active_power,
        $number(t[4]) AS voltage,
        $number(t[5]) AS sub_metering_1,
        $number(t[6]) AS sub_metering_2,
        $number(t[7]) AS sub_metering_3
    FROM texts
), judged AS (
    SELECT *,
        list_position([text IS NULL FOR text IN t], true) AS first_missing,
        list_position(
            [meter_id IS NULL, reading_ts IS NULL] || [m IS NULL FOR m IN [$reading_measures]], true
        ) AS first_bad
    FROM typed
)
SELECT * EXCLUDE (t, first_missing, first_bad),
    CASE
        WHEN t IS NULL THEN 'not_object'
        WHEN first_missing IS NOT NULL THEN 'missing_field'
        WHEN first_bad IS NOT NULL THEN 'bad_value'
    END AS reason,
    CASE WHEN t IS NOT NULL THEN [
        'meter_id', 'timestamp', 'global_active_power', 'voltage',
        'sub_metering_1', 'sub_metering_2', 'sub_metering_3'
    ][coalesce(first_missing, first_bad)] END AS bad_field
FROM judged
