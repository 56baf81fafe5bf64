-- The messages that the sample of unreadable ones is drawn from, with the size of their stratum.
SELECT *, count(*) OVER (PARTITION BY service, content_kind) AS stratum_size
FROM (
    SELECT archive_id, message_id, coalesce(nullif(service, ''), 'Unknown') AS service, content_kind
    FROM messages
    JOIN ${display_text} USING (archive_id, message_id)
    WHERE content_kind <> 'text'
)
