-- One row per path from a handle to a message.
SELECT archive_id, h.handle_id, chat_id, message_id
FROM handles AS h
JOIN chat_handle_join USING (archive_id, handle_id)
JOIN chats USING (archive_id, chat_id)
JOIN chat_message_join USING (archive_id, chat_id)
JOIN messages USING (archive_id, message_id)
