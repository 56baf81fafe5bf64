-- One row per contact and message that it reaches.
SELECT archive_id, handle_id, message_id, count(*) AS path_count
FROM ${contact_message_links}
GROUP BY ALL
