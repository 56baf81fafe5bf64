-- The four figures by which contacts are segmented.
SELECT archive_id, handle_id, ln(1 + count(*)) AS log_messages, count(*) FILTER (outgoing) / count(*) AS outgoing_share,
       count(extracted_text) / count(*) AS readable_share,
       count(*) FILTER (cache_has_attachments <> 0) / count(*) AS attachment_share
FROM ${contact_messages}
JOIN ${text_recovery} USING (archive_id, message_id)
GROUP BY archive_id, handle_id
