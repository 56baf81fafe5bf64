-- The messages of which some put contains a watched phrase.
SELECT DISTINCT term_id, archive_id, message_id, term
FROM ${distinct_updates}
JOIN ${folded_terms}
  ON contains(translate(extracted_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), folded)
WHERE is_valid AND change_kind = 'put' AND term_kind = 'text' AND term <> ''
