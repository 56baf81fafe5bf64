-- Me for outgoing messages, else the contact.
SELECT archive_id, handle_id, message_id, if(outgoing, 'Me', id) AS sender
FROM ${contact_messages}
JOIN handles USING (archive_id, handle_id)
