WITH timed AS (
    SELECT record_id, dataset_id, rec_date + $time_of_day(rec_time) AS reading_ts,
        CASE WHEN global_active_power IS NOT NULL
            THEN {id: record_id, micros: epoch_us(reading_ts), kw: global_active_power} END AS known
    FROM consumption
), flanked AS (
    SELECT *, lag(known IGNORE NULLS) OVER in_time AS b, lead(known IGNORE NULLS) OVER in_time AS a
    FROM timed
    WHERE reading_ts IS NOT NULL
    WINDOW in_time AS (PARTITION BY dataset_id ORDER BY reading_ts, record_id)
)
SELECT record_id, dataset_id, reading_ts, b.id AS before_id, a.id AS after_id,
    CASE WHEN a.micros = b.micros THEN (a.kw + b.kw) / 2
        ELSE b.kw + (a.kw - b.kw) * (epoch_us(reading_ts) - b.micros) / (a.micros - b.micros)
    END AS filled_power
FROM flanked
WHERE known IS NULL
