-- The six exported values of each timeline entry.
SELECT archive_id, t.handle_id, seq, readable_date AS date, coalesce(sender, '') AS sender, display_text AS message,
       coalesce(nullif(t.service, ''), 'Unknown') AS service,
       if(cache_has_attachments <> 0, 'Yes', 'No') AS has_attachments,
       coalesce(nullif(balloon_bundle_id, ''), 'Text') AS message_type
FROM ${contact_timeline} AS t
JOIN messages USING (archive_id, message_id)
