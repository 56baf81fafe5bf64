-- Threads, grown downwards from their roots. Replies that no root reaches lie on or behind a cycle.
WITH RECURSIVE parents AS (
    SELECT m.archive_id, m.message_id, m.reply_to_guid, min(p.message_id) AS parent_id
    FROM messages AS m
    LEFT JOIN messages AS p ON p.archive_id = m.archive_id AND p.guid = m.reply_to_guid
    GROUP BY ALL
), threads AS (
    SELECT archive_id, message_id, message_id AS root_id, 0::BIGINT AS depth FROM parents WHERE parent_id IS NULL
    UNION ALL
    SELECT p.archive_id, p.message_id, t.root_id, t.depth + 1
    FROM threads AS t
    JOIN parents AS p ON p.archive_id = t.archive_id AND p.parent_id = t.message_id
)
SELECT archive_id, message_id, parent_id, root_id, depth, thread_size
FROM parents
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY archive_id, root_id) AS thread_size FROM threads)
    USING (archive_id, message_id)
WHERE reply_to_guid IS NOT NULL
