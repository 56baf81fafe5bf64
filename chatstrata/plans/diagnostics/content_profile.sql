-- Message counts by where content is stored.
SELECT archive_id, count(message_id) AS message_total, count(*) FILTER (text <> '') AS with_text,
       count(message_id) FILTER (text IS NULL) AS null_text, count(*) FILTER (text = '') AS empty_text,
       count(attributedbody) AS with_attributedbody, count(payload_data) AS with_payload
FROM archive_list
FULL JOIN messages USING (archive_id)
GROUP BY ALL
