-- The distinct existing members of each existing chat.
SELECT DISTINCT archive_id, chat_id, handle_id
FROM chat_handle_join
JOIN chats USING (archive_id, chat_id)
JOIN handles USING (archive_id, handle_id)
