-- Recovered text or a placeholder.
SELECT archive_id, message_id,
       CASE WHEN extracted_text IS NOT NULL THEN 'text'
            WHEN cache_has_attachments <> 0 THEN 'attachment'
            WHEN balloon_bundle_id <> '' THEN 'app'
            WHEN associated_message_type <> 0 THEN 'reaction'
            ELSE 'none' END AS content_kind,
       CASE content_kind WHEN 'text' THEN extracted_text
                         WHEN 'attachment' THEN '[Attachment]'
                         WHEN 'app' THEN '[App Message: ' || balloon_bundle_id || ']'
                         WHEN 'reaction' THEN '[Reaction/Effect]'
                         ELSE '[No text content]' END AS display_text
FROM messages
JOIN ${text_recovery} USING (archive_id, message_id)
