-- The stored messages of each contact. handle_id is the contact's.
SELECT d.handle_id, m.* EXCLUDE (handle_id), coalesce(m.is_from_me, 0) <> 0 AS outgoing
FROM ${distinct_messages} AS d
JOIN messages AS m USING (archive_id, message_id)
