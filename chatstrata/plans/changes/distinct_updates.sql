-- Each update once, with whether it is valid and the text that its own content yields.
WITH updates AS (SELECT DISTINCT * FROM message_updates), texts AS (
    WITH messages AS (SELECT * REPLACE (update_id AS message_id) FROM updates)
    SELECT message_id AS update_id, extracted_text, text_source, display_text
    FROM ${text_recovery}
    JOIN ${display_text} USING (archive_id, message_id)
)
SELECT *, epoch_us(captured_at) AS captured_us,
       coalesce(message_id IS NOT NULL AND change_kind IN ('put', 'delete'), false) AS is_valid
FROM updates
JOIN texts USING (update_id)
