-- Each contact's distinct messages, numbered by date.
SELECT archive_id, handle_id,
       row_number() OVER (PARTITION BY archive_id, handle_id ORDER BY date NULLS FIRST, message_id) AS seq,
       message_id, date
FROM ${contact_messages}
