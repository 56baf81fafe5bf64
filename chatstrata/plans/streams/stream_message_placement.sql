-- The distinct placements of known messages once both sides have arrived.
SELECT DISTINCT archive_id, chat_id, message_id, readable_date, display_text
FROM chat_message_join
JOIN ${readable_messages} USING (archive_id, message_id)
WHERE chat_id IS NOT NULL
