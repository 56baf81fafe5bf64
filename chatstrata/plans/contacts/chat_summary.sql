-- Members and messages of every chat.
WITH members AS (SELECT archive_id, chat_id, count(*) AS members FROM ${chat_members} GROUP BY ALL),
     held AS (SELECT * FROM ${chat_messages} JOIN ${text_recovery} USING (archive_id, message_id))
SELECT archive_id, chat_id, display_name, coalesce(members.members, 0) AS member_count,
       count(message_id) AS message_count, count(*) FILTER (outgoing) AS outgoing_count,
       count(*) FILTER (cache_has_attachments <> 0) AS attachment_count, count(extracted_text) AS readable_count,
       min(date) FILTER (date > 0) AS first_date, max(date) FILTER (date > 0) AS last_date
FROM chats
LEFT JOIN members USING (archive_id, chat_id)
LEFT JOIN held USING (archive_id, chat_id)
GROUP BY ALL
