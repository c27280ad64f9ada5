SELECT row_number() OVER (ORDER BY reading_ts, reading_id) AS row_no, *
FROM readings
WHERE reading_ts::DATE BETWEEN DATE '2007-01-01' AND DATE '2007-01-31'
