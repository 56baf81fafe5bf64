-- One row per occurrence of a word.
SELECT archive_id, message_id, unnest(regexp_extract_all(folded_text, '[\pL\pN]+')) AS word FROM ${folded_texts}
