WITH messages AS (SELECT *, msg_value AS event FROM reading_messages)
SELECT * FROM ($events_in(messages))
