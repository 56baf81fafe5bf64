-- Every path and every dead end.
SELECT h.archive_id, h.handle_id, c.chat_id, m.message_id
FROM handles AS h
LEFT JOIN chat_handle_join AS j ON j.archive_id = h.archive_id AND j.handle_id = h.handle_id
LEFT JOIN chats AS c ON c.archive_id = j.archive_id AND c.chat_id = j.chat_id
LEFT JOIN chat_message_join AS p ON p.archive_id = c.archive_id AND p.chat_id = c.chat_id
LEFT JOIN messages AS m ON m.archive_id = p.archive_id AND m.message_id = p.message_id
