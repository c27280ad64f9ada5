WITH hours AS (
    SELECT meter_id, hour(reading_ts) AS hour_of_day, avg(global_active_power) AS kw,
        avg(kw) OVER (PARTITION BY meter_id) AS mean_power
    FROM readings
    WHERE NOT $is_zero_filled
    GROUP BY 1, 2
)
SELECT meter_id, mean_power, list(kw / mean_power ORDER BY hour_of_day) AS shape
FROM hours
WHERE mean_power > 0
GROUP BY 1, 2
HAVING count(*) = 24
ORDER BY 1
