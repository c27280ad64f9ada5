SELECT this.meter_id, this.reading_day, this.avg_power,
    count(*)::INTEGER AS baseline_days,
    avg(earlier.avg_power) AS baseline_mean,
    stddev_samp(earlier.avg_power) AS baseline_std,
    (this.avg_power - baseline_mean) / baseline_std AS z_score
FROM analytics_daily AS this
JOIN analytics_daily AS earlier ON earlier.meter_id = this.meter_id
    AND earlier.reading_day BETWEEN this.reading_day - 28 AND this.reading_day - 1
GROUP BY 1, 2, 3
HAVING baseline_days >= 14 AND baseline_std > 1e-6 AND abs(z_score) > 3
