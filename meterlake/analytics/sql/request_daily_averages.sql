SELECT request_id, meter_id, reading_ts::DATE AS reading_day,
    $rounded_mean(global_active_power) AS avg_power
FROM ($analysis_ranges) JOIN readings USING (meter_id)
WHERE kind = 'averages' AND reading_ts::DATE BETWEEN first_day AND last_day
GROUP BY 1, 2, 3
