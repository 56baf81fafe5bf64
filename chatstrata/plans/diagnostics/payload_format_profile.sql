-- Payloads of messages without stored text, by app and first byte.
SELECT coalesce(nullif(balloon_bundle_id, ''), 'Text') AS message_type, hex(payload_data)[1:2] AS signature,
       count(*) AS message_count, count(DISTINCT archive_id) AS archive_count,
       count(*) FILTER (extracted_text IS NULL) AS unreadable_count,
       sum(octet_length(payload_data))::BIGINT AS total_bytes, max(octet_length(payload_data)) AS max_bytes,
       first(hex(payload_data) ORDER BY archive_id, message_id) FILTER (octet_length(payload_data) <= 199)
           AS example_hex
FROM messages
JOIN ${text_recovery} USING (archive_id, message_id)
WHERE coalesce(text, '') = '' AND octet_length(payload_data) > 0
GROUP BY ALL
