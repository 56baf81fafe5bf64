-- Stored text without Unicode white space at either end.
SELECT archive_id, message_id,
       nullif(regexp_replace(text, '^[\t-\r\x1C-\x1F\x85\pZ]+|[\t-\r\x1C-\x1F\x85\pZ]+$', '', 'g'), '') AS clean_text
FROM messages
