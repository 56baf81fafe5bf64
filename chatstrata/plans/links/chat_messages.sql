-- The distinct stored messages of each existing chat.
SELECT chat_id, m.*, coalesce(m.is_from_me, 0) <> 0 AS outgoing
FROM (SELECT DISTINCT * FROM chat_message_join)
JOIN chats USING (archive_id, chat_id)
JOIN messages AS m USING (archive_id, message_id)
