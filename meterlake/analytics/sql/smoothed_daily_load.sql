WITH RECURSIVE series AS (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY reading_day) AS step
    FROM analytics_daily
), smoothed AS (
    SELECT meter_id, reading_day, step, NULL::DOUBLE AS expected_kw, avg_power AS level_kw,
        0::DOUBLE AS trend
    FROM series
    WHERE step = 1
    UNION ALL
    SELECT s.meter_id, s.reading_day, s.step, p.level_kw + p.trend,
        0.3 * s.avg_power + 0.7 * (p.level_kw + p.trend) AS new_level,
        0.1 * (new_level - p.level_kw) + 0.9 * p.trend
    FROM smoothed AS p JOIN series AS s ON s.meter_id = p.meter_id AND s.step = p.step + 1
)
SELECT meter_id, reading_day, expected_kw, level_kw, level_kw + trend AS next_kw FROM smoothed
