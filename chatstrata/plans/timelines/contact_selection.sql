-- The stored messages of each request's selected contact.
SELECT request_id, seq, archive_id, h.handle_id, message_id, text, hex(attributedbody) AS attributedbody_hex,
       hex(payload_data) AS payload_hex, m.date, date_read, date_delivered, is_from_me, m.service, account, subject,
       cache_has_attachments, balloon_bundle_id, associated_message_type, hex(message_summary_info) AS summary_hex,
       contact_identifier, uncanonicalized_id
FROM ${best_match}
JOIN search_requests USING (request_id, archive_id)
JOIN handles AS h USING (archive_id, handle_id)
JOIN ${timeline_order} USING (archive_id, handle_id)
JOIN messages AS m USING (archive_id, message_id)
WHERE coalesce(message_limit, 0) <= 0 OR seq <= message_limit
