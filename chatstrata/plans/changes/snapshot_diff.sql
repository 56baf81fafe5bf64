-- The guids that differ between consecutive copies.
WITH pairs AS (
    SELECT owner_id, lag(archive_id) OVER (PARTITION BY owner_id ORDER BY copied_at, archive_id) AS old_archive_id,
           archive_id AS new_archive_id
    FROM archive_list
    QUALIFY old_archive_id IS NOT NULL
), texts AS (
    SELECT archive_id, guid, first(extracted_text ORDER BY message_id) AS text
    FROM messages
    JOIN ${text_recovery} USING (archive_id, message_id)
    WHERE guid IS NOT NULL
    GROUP BY ALL
)
SELECT owner_id, old_archive_id, new_archive_id, guid,
       CASE WHEN o.archive_id IS NULL THEN 'added' WHEN n.archive_id IS NULL THEN 'removed' ELSE 'edited' END
           AS difference,
       o.text AS old_text, n.text AS new_text
FROM (FROM pairs JOIN texts ON archive_id = old_archive_id) AS o
FULL JOIN (FROM pairs JOIN texts ON archive_id = new_archive_id) AS n
    USING (owner_id, old_archive_id, new_archive_id, guid)
WHERE o.archive_id IS NULL OR n.archive_id IS NULL OR o.text IS DISTINCT FROM n.text
