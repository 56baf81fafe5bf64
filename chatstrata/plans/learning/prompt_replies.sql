-- Whether each incoming message from 1 July 2024 on was answered within an hour.
SELECT archive_id, chat_id, message_id,
       coalesce(lead(outgoing) OVER chat AND lead(date) OVER chat - date <= 3600000000000, false) AS replied
FROM ${chat_messages}
WHERE date > 0
WINDOW chat AS (PARTITION BY archive_id, chat_id ORDER BY date, message_id)
QUALIFY NOT outgoing AND date >= 741484800000000000
