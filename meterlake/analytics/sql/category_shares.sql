WITH months AS (
    SELECT meter_id, date_trunc('month', reading_ts)::DATE AS month_start,
        sum(global_active_power) * 1000 / 60 AS total,
        sum(sub_metering_1) AS kitchen,
        sum(sub_metering_2) AS laundry,
        sum(sub_metering_3) AS water_heater_ac,
        total - kitchen - laundry - water_heater_ac AS other
    FROM readings
    GROUP BY 1, 2
)
SELECT meter_id, month_start, category, energy_wh,
    CASE WHEN total > 0 THEN energy_wh / total END AS energy_share
FROM months UNPIVOT (energy_wh FOR category IN (kitchen, laundry, water_heater_ac, other))
