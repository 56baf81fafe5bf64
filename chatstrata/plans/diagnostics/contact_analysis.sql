-- Counts and earliest empty messages of each request's first hit.
SELECT request_id, archive_id, handle_id, contact_identifier, message_count, text_message_count, timeline_messages,
       readable_messages, coalesce(ids, '') AS empty_message_ids
FROM ${contact_search}
JOIN ${recovery_summary} USING (archive_id, handle_id)
LEFT JOIN (
    SELECT archive_id, handle_id, string_agg(message_id, ',' ORDER BY seq) AS ids FROM ${earliest_empty} GROUP BY ALL
) USING (archive_id, handle_id)
WHERE rank = 1
