-- The messages that get a junk score, with their agreed label.
SELECT archive_id, message_id, label, label IS NOT NULL AND message_id % 5 = 0 AS held_out
FROM messages
JOIN ${text_recovery} USING (archive_id, message_id)
LEFT JOIN (
    SELECT archive_id, message_id, min(is_junk) AS label
    FROM message_labels
    GROUP BY ALL
    HAVING count(DISTINCT is_junk) = 1
) USING (archive_id, message_id)
WHERE coalesce(is_from_me, 0) = 0 AND extracted_text IS NOT NULL
