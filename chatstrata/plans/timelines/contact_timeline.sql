-- Each contact's readable history.
SELECT archive_id, o.handle_id, seq, message_id, h.id AS contact_identifier, o.date, readable_date,
       if(m.is_from_me <> 0, 'Me', h.id) AS sender, m.service, extracted_text, display_text
FROM ${timeline_order} AS o
JOIN handles AS h USING (archive_id, handle_id)
JOIN messages AS m USING (archive_id, message_id)
JOIN ${readable_messages} USING (archive_id, message_id)
