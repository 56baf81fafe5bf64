-- The winning update of each message once the whole feed has arrived.
SELECT archive_id, message_id, update_id, captured_us, change_kind = 'delete' AS deleted,
       if(change_kind = 'put', display_text, NULL) AS display_text,
       count(*) OVER (PARTITION BY archive_id, message_id) AS update_count
FROM ${distinct_updates}
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY archive_id, message_id ORDER BY captured_us DESC, update_id DESC) = 1
