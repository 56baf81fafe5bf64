-- The 50 handles with the most paths per archive.
SELECT archive_id, (row_number() OVER (PARTITION BY archive_id ORDER BY message_count DESC, handle_id))::INT AS rank,
       handle_id, contact_identifier, message_count, text_message_count, last_message_date
FROM ${active_contacts}
QUALIFY rank <= 50
