-- The distinct successive states of each updated message.
WITH changes AS (
    SELECT archive_id, message_id, captured_us, update_id, change_kind = 'delete' AS deleted,
           if(change_kind = 'put', extracted_text, NULL) AS extracted_text
    FROM ${distinct_updates}
    WHERE is_valid
), states AS (
    FROM changes
    UNION ALL
    SELECT archive_id, message_id, NULL, NULL, false, extracted_text
    FROM ${text_recovery} SEMI JOIN changes USING (archive_id, message_id)
), versions AS (
    FROM states
    WINDOW history AS (PARTITION BY archive_id, message_id ORDER BY captured_us NULLS FIRST, update_id)
    QUALIFY deleted IS DISTINCT FROM lag(deleted) OVER history
         OR extracted_text IS DISTINCT FROM lag(extracted_text) OVER history
)
SELECT archive_id, message_id, row_number() OVER kept AS version, deleted, extracted_text,
       captured_us AS valid_from_us, lead(captured_us) OVER kept AS valid_to_us
FROM versions
WINDOW kept AS (PARTITION BY archive_id, message_id ORDER BY captured_us NULLS FIRST, update_id)
