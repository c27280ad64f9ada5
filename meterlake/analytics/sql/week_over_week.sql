WITH weeks AS (
    SELECT meter_id, date_trunc('week', reading_day)::DATE AS week_start,
        count(*)::INTEGER AS day_count,
        sum(avg_power * samples) / nullif(sum(samples), 0) AS avg_power
    FROM analytics_daily
    GROUP BY 1, 2
)
SELECT this.*, earlier.avg_power AS previous_power,
    this.avg_power / nullif(earlier.avg_power, 0) AS power_ratio
FROM weeks AS this
LEFT JOIN weeks AS earlier
    ON earlier.meter_id = this.meter_id AND earlier.week_start = this.week_start - 7
