WITH pauses AS (
    SELECT meter_id, lag(reading_ts) OVER (PARTITION BY meter_id ORDER BY reading_ts) AS gap_start,
        reading_ts AS gap_end, epoch_us(gap_end) - epoch_us(gap_start) AS pause
    FROM (SELECT DISTINCT meter_id, reading_ts FROM readings WHERE $in_data_window(reading_ts))
), steps AS (
    SELECT meter_id, pause AS step
    FROM pauses
    WHERE pause IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY count(*) DESC, pause) = 1
)
SELECT meter_id, gap_start, gap_end, step / 1e6 AS step_seconds, pause // step - 1 AS missed
FROM pauses JOIN steps USING (meter_id)
WHERE pause >= 2 * step
