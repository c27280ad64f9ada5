SELECT * FROM consumption ORDER BY record_id LIMIT 1000
