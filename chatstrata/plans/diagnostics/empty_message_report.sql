-- Each contact's first ten paths to a message without stored text.
SELECT archive_id, handle_id,
       (row_number() OVER (PARTITION BY archive_id, handle_id ORDER BY date NULLS FIRST, message_id))::INT AS seq,
       d.* EXCLUDE (archive_id)
FROM ${contact_message_links}
JOIN ${payload_diagnostics} AS d USING (archive_id, message_id)
QUALIFY seq <= 10
