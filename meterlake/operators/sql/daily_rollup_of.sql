SELECT meter_id, reading_ts::DATE AS reading_day, $rollup_figures
FROM ARG
GROUP BY 1, 2
