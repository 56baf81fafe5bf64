-- The first five timeline entries as lines.
SELECT archive_id, handle_id, seq::INT AS seq, message_id,
       '[' || readable_date || '] ' || coalesce(sender, 'None') || ': ' || display_text AS line
FROM ${contact_timeline}
WHERE seq <= 5
