-- The timeline entries once all messages have arrived.
SELECT archive_id, handle_id, message_id, date, readable_date, sender, display_text FROM ${contact_timeline}
