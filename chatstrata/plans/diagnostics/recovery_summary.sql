-- Each contact's messages by kind.
SELECT archive_id, handle_id, count(*) AS timeline_messages,
       count(*) FILTER (content_kind = 'text') AS readable_messages,
       count(*) FILTER (content_kind = 'attachment') AS attachment_messages,
       count(*) FILTER (content_kind = 'app') AS app_messages,
       count(*) FILTER (content_kind = 'reaction') AS reaction_messages,
       count(*) FILTER (content_kind = 'none') AS blank_messages
FROM ${distinct_messages}
JOIN ${display_text} USING (archive_id, message_id)
GROUP BY ALL
