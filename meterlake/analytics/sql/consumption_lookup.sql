SELECT request_id, record_id, rec_date IS NOT NULL AS found,
    consumption.dataset_id, rec_date, rec_time, $record_measures
FROM consumption_requests LEFT JOIN consumption USING (record_id)
WHERE op IN ('patch', 'delete')
