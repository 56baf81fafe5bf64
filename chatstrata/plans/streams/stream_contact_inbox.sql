-- Each contact's counts and last timeline entry once all messages have arrived.
SELECT archive_id, handle_id, message_count, text_message_count, message_id AS last_message_id,
       date AS last_message_date, display_text AS last_display_text
FROM ${contact_timeline}
JOIN ${active_contacts} USING (archive_id, handle_id)
QUALIFY seq = max(seq) OVER (PARTITION BY archive_id, handle_id)
