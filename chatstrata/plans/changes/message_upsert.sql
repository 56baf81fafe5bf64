-- The merged messages with their recovered text.
WITH merged AS ${updated_messages}
SELECT archive_id, message_id, update_id, guid, date, date_read, is_from_me, extracted_text
FROM merged
JOIN (WITH messages AS (FROM merged) FROM ${text_recovery}) USING (archive_id, message_id)
