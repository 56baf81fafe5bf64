-- Every handle with the smallest handle that shared chats connect it to.
WITH RECURSIVE members AS ${chat_members}, reach AS (
    SELECT archive_id, handle_id, handle_id AS other FROM handles
    UNION
    SELECT r.archive_id, r.handle_id, b.handle_id
    FROM reach AS r
    JOIN members AS a ON a.archive_id = r.archive_id AND a.handle_id = r.other
    JOIN members AS b ON b.archive_id = a.archive_id AND b.chat_id = a.chat_id
)
SELECT r.archive_id, r.handle_id, min(other) AS circle_id, count(DISTINCT other) AS circle_size,
       count(DISTINCT chat_id) AS chat_count
FROM reach AS r
LEFT JOIN members AS m ON m.archive_id = r.archive_id AND m.handle_id = r.other
GROUP BY ALL
