-- The author of each message in a chat with several members.
WITH members AS ${chat_members},
     group_chats AS (SELECT archive_id, chat_id FROM members GROUP BY ALL HAVING count(*) >= 2)
SELECT m.archive_id, m.chat_id, m.message_id,
       CASE WHEN m.outgoing THEN 'me'
            WHEN j.handle_id IS NOT NULL THEN 'member'
            WHEN h.handle_id IS NOT NULL THEN 'outsider'
            ELSE 'unknown' END AS author_kind,
       if(m.outgoing, NULL, h.handle_id) AS author_handle_id, if(m.outgoing, 'Me', h.id) AS sender
FROM ${chat_messages} AS m
SEMI JOIN group_chats USING (archive_id, chat_id)
LEFT JOIN handles AS h ON h.archive_id = m.archive_id AND h.handle_id = m.handle_id
LEFT JOIN members AS j ON j.archive_id = m.archive_id AND j.chat_id = m.chat_id AND j.handle_id = m.handle_id
