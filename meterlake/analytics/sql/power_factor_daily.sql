SELECT dataset_id, rec_date, count(*) AS samples,
    sum(global_active_power) / 60 AS active_kwh,
    sum(global_reactive_power) / 60 AS reactive_kvarh,
    active_kwh / nullif(sqrt(active_kwh ** 2 + reactive_kvarh ** 2), 0) AS power_factor,
    max(global_intensity) AS peak_current
FROM consumption
WHERE global_active_power IS NOT NULL AND global_reactive_power IS NOT NULL
GROUP BY 1, 2
