WITH loads AS (
    SELECT *, hour_start::DATE AS reading_day,
        sum(meter_kw) OVER (PARTITION BY hour_start) AS fleet_kw,
        max(meter_kw) OVER (PARTITION BY meter_id, hour_start::DATE) AS own_peak_kw
    FROM ($hourly_loads)
), near_peak AS (
    SELECT * FROM loads QUALIFY fleet_kw >= max(fleet_kw) OVER (PARTITION BY reading_day) - 1e-6
)
SELECT reading_day, meter_id, hour(hour_start)::INTEGER AS peak_hour, meter_kw, fleet_kw,
    CASE WHEN fleet_kw > 0 THEN meter_kw / fleet_kw END AS load_share, own_peak_kw
FROM near_peak
QUALIFY hour_start = min(hour_start) OVER (PARTITION BY reading_day)
