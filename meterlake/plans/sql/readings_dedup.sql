SELECT meter_id, reading_ts, reading_id, $reading_measures, copies, conflicting
FROM readings
JOIN (
    SELECT min(reading_id) AS reading_id, count(*) AS copies,
        count(DISTINCT [$reading_measures]) > 1 AS conflicting
    FROM readings
    GROUP BY meter_id, reading_ts
) USING (reading_id)
