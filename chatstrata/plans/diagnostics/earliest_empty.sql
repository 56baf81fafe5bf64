-- The ids behind the report on empty messages.
SELECT archive_id, handle_id, seq, message_id, date FROM ${empty_message_report}
