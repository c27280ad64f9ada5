SELECT (SELECT count(*) FROM readings) AS deleted, 0::BIGINT AS readings_left,
    (SELECT count(*) FROM analytics_daily) AS rollup_rows
