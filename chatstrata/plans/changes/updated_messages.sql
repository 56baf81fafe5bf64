-- The messages table after the update feed.
WITH winners AS ${winning_updates}
FROM messages ANTI JOIN winners USING (archive_id, message_id)
UNION ALL BY NAME
SELECT * EXCLUDE (captured_at, change_kind, chat_id) FROM winners WHERE change_kind = 'put'
