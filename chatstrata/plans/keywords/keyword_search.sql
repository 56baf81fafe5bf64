-- The messages that contain each watched phrase.
SELECT term_id, archive_id, message_id, instr(folded_text, folded) AS first_position,
       len(string_split(folded_text, folded)) - 1 AS occurrences, readable_date
FROM ${folded_texts}
JOIN ${timestamp_normalization} USING (archive_id, message_id)
JOIN ${folded_terms} ON contains(folded_text, folded)
WHERE term_kind = 'text' AND term <> ''
