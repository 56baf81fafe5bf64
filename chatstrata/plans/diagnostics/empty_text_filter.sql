-- The messages without stored text.
SELECT archive_id, message_id, date, text FROM messages WHERE coalesce(text, '') = ''
