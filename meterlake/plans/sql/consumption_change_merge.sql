WITH requests AS (
    SELECT request_id, status, record_id, dataset_id
    FROM ($consumption_change_outcomes) JOIN consumption_requests USING (request_id)
), latest AS (
    SELECT CASE status WHEN 'created' THEN 'inserted' ELSE 'stored' END AS origin,
        CASE status WHEN 'created' THEN request_id ELSE record_id END AS origin_id,
        field, arg_max(coalesce(text, 'cleared'), request_id) AS text
    FROM requests JOIN ($body_fields) USING (request_id)
    WHERE status IN ('created', 'updated')
    GROUP BY 1, 2, 3
), changes AS (
    SELECT origin, origin_id, [texts[name] FOR name IN [
        'Date', 'Time', 'Global_active_power', 'Global_reactive_power', 'Voltage',
        'Global_intensity', 'Sub_metering_1', 'Sub_metering_2', 'Sub_metering_3'
    ]] AS t
    FROM (SELECT origin, origin_id, map(list(field), list(text)) AS texts FROM latest GROUP BY 1, 2)
), records AS (
    SELECT 'stored' AS origin, record_id AS origin_id, *
    FROM consumption
    WHERE record_id NOT IN (SELECT record_id FROM requests WHERE status = 'deleted')
    UNION ALL BY NAME
    SELECT 'inserted' AS origin, request_id AS origin_id, dataset_id,
        (SELECT greatest(max(record_id), 0) FROM consumption)
            + row_number() OVER (ORDER BY request_id) AS record_id
    FROM requests
    WHERE status = 'created'
)
SELECT origin, origin_id, record_id, dataset_id,
    if(t[1] IS NULL, rec_date, $flexible_date(t[1])) AS rec_date,
    coalesce(t[2], rec_time) AS rec_time,
    if(t[3] IS NULL, global_active_power, $number(t[3])) AS global_active_power,
    if(t[4] IS NULL, global_reactive_power, $number(t[4])) AS global_reactive_power,
    if(t[5] IS NULL, voltage, $number(t[5])) AS voltage,
    if(t[6] IS NULL, global_intensity, $number(t[6])) AS global_intensity,
    if(t[7] IS NULL, sub_metering_1, $number(t[7])) AS sub_metering_1,
    if(t[8] IS NULL, sub_metering_2, $number(t[8])) AS sub_metering_2,
    if(t[9] IS NULL, sub_metering_3, $number(t[9])) AS sub_metering_3
FROM records LEFT JOIN changes USING (origin, origin_id)
