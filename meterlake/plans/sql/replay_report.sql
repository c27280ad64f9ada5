SELECT request_id, status, range_start, range_end,
    count(*) FILTER (is_sent) AS records_published,
    count(*) FILTER (NOT is_sent) AS records_dropped,
    count(*) FILTER (is_sent AND list_count([$reading_measures]) < 5) AS records_filled
FROM ($replay_ranges) AS request
LEFT JOIN (SELECT *, $time_of_day(rec_time) IS NOT NULL AS is_sent FROM consumption) AS record
    ON record.dataset_id = request.dataset_id AND rec_date BETWEEN range_start AND range_end
GROUP BY ALL
