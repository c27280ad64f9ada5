WITH requests AS (SELECT * FROM ($analysis_ranges) WHERE kind IN ('peaks', 'categories')),
matched AS (
    SELECT * FROM requests JOIN readings USING (meter_id)
    WHERE reading_ts::DATE BETWEEN first_day AND last_day
), peaks AS (
    SELECT request_id, hour(reading_ts)::INTEGER AS peak_hour,
        $rounded_mean(global_active_power) AS avg_power
    FROM matched
    WHERE kind = 'peaks'
    GROUP BY 1, 2
    QUALIFY row_number() OVER (
        PARTITION BY request_id
        ORDER BY $millionths(global_active_power) / count(*) DESC, min(reading_ts)
    ) = 1
), categories AS (
    SELECT request_id,
        $rounded_sum(sub_metering_1) AS kitchen,
        $rounded_sum(sub_metering_2) AS laundry,
        $rounded_sum(sub_metering_3) AS water_heater_ac
    FROM matched
    WHERE kind = 'categories'
    GROUP BY 1
)
SELECT request_id, kind,
    CASE
        WHEN meter_id IS NULL OR first_day IS NULL OR last_day IS NULL THEN 'invalid'
        WHEN peak_hour IS NULL AND kitchen IS NULL THEN 'not_found'
        ELSE 'ok'
    END AS status,
    peak_hour, avg_power, kitchen, laundry, water_heater_ac
FROM requests LEFT JOIN peaks USING (request_id) LEFT JOIN categories USING (request_id)
