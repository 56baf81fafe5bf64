-- The last valid update of each message.
FROM message_updates
WHERE message_id IS NOT NULL AND change_kind IN ('put', 'delete')
QUALIFY row_number() OVER (PARTITION BY archive_id, message_id ORDER BY captured_at DESC, update_id DESC) = 1
