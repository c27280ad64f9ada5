WITH members AS (
    SELECT request_id, member.key AS field, member.type AS kind, member.value ->> '$' AS text
    FROM consumption_requests, json_each(CASE WHEN json_valid(body) THEN body END) AS member
    WHERE member.key IN (
        'Date', 'Time', 'Global_active_power', 'Global_reactive_power', 'Voltage',
        'Global_intensity', 'Sub_metering_1', 'Sub_metering_2', 'Sub_metering_3'
    )
    QUALIFY row_number() OVER (PARTITION BY request_id, member.key ORDER BY member.id DESC) = 1
)
SELECT request_id, field, text, CASE field
    WHEN 'Date' THEN $flexible_date(text) IS NOT NULL
    WHEN 'Time' THEN kind = 'VARCHAR' AND length(text) <= 20
    ELSE kind = 'NULL' OR $number(text) IS NOT NULL
END AS is_valid
FROM members
