-- Recovered texts with A-Z lowered.
SELECT archive_id, message_id,
       translate(extracted_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded_text
FROM ${text_recovery}
