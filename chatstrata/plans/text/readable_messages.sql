-- The readable date and text of every message.
SELECT archive_id, message_id, readable_date, content_kind, display_text,
       if(content_kind = 'text', display_text, NULL) AS extracted_text
FROM ${display_text}
JOIN ${timestamp_normalization} USING (archive_id, message_id)
