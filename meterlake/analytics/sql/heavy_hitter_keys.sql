SELECT msg_key, count(*) AS estimated_count,
    (SELECT count(msg_key) FROM reading_messages) AS total_messages
FROM reading_messages
WHERE msg_key IS NOT NULL
GROUP BY 1
HAVING count(*) * 100 >= (SELECT count(msg_key) FROM reading_messages)
