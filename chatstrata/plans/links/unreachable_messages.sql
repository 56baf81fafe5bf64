-- The messages that no path reaches.
WITH placed AS (
    SELECT p.archive_id, p.message_id, count(c.chat_id) AS existing_chats
    FROM chat_message_join AS p
    LEFT JOIN chats AS c ON c.archive_id = p.archive_id AND c.chat_id = p.chat_id
    GROUP BY ALL
)
SELECT archive_id, message_id,
       CASE WHEN existing_chats IS NULL THEN 'no_placement'
            WHEN existing_chats = 0 THEN 'missing_chat'
            ELSE 'no_member' END AS reason,
       readable_date, display_text
FROM ${readable_messages}
LEFT JOIN placed USING (archive_id, message_id)
ANTI JOIN ${contact_message_links} USING (archive_id, message_id)
