-- Each owner's messages, as the latest copy that holds each one has it.
WITH copies AS (
    SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY copied_at DESC, archive_id DESC) AS age
    FROM archive_list
), held AS (
    SELECT *, if(guid IS NULL, archive_id || '/' || message_id, NULL) AS own_identity
    FROM messages
    JOIN copies USING (archive_id)
    JOIN ${text_recovery} USING (archive_id, message_id)
)
SELECT owner_id, archive_id, message_id, guid, date, extracted_text,
       count(DISTINCT archive_id) OVER (PARTITION BY owner_id, guid, own_identity) AS copy_count, age = 1 AS in_latest
FROM held
QUALIFY row_number() OVER (PARTITION BY owner_id, guid, own_identity ORDER BY age, message_id) = 1
