-- Flags and blobs of the messages without stored text.
SELECT archive_id, message_id, date, coalesce(cache_has_attachments, 0) <> 0 AS has_attachments, balloon_bundle_id,
       associated_message_type, service, text, hex(attributedbody) AS attributedbody_hex,
       coalesce(octet_length(payload_data), 0) AS payload_length,
       if(payload_length BETWEEN 1 AND 199, hex(payload_data), NULL) AS payload_hex
FROM messages
WHERE coalesce(text, '') = ''
