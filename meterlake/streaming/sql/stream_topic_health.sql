SELECT topic_partition, produced_at::DATE AS produced_day, count(*) AS message_count,
    count(*) - count(reason) AS valid_count, count(reason) AS rejected_count,
    count(*) FILTER (reason IS NULL AND msg_key IS DISTINCT FROM meter_id::VARCHAR)
        AS miskeyed_count,
    max(message_id) AS last_message_id
FROM ($decoded_messages)
GROUP BY 1, 2
