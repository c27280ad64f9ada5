SELECT message_id, topic_partition, msg_key, msg_value, reason, bad_field
FROM ($decoded_messages)
WHERE reason IS NOT NULL
