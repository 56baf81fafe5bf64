-- The rows of each table that stay and that go when the watched addresses are erased.
WITH spellings AS (
    SELECT NULL AS archive_id, NULL AS handle_id, term AS spelling FROM watch_terms WHERE term_kind = 'address'
    UNION ALL
    SELECT archive_id, handle_id, unnest([id, uncanonicalized_id]) FROM handles
), addresses AS (
    SELECT archive_id, handle_id,
           translate(spelling, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
           nullif(if(contains(lowered, '@'), lowered, regexp_replace(lowered, '[^a-z0-9]', '', 'g')), '') AS address
    FROM spellings
), h AS (
    SELECT archive_id, handle_id,
           coalesce(bool_or(address IN (SELECT address FROM addresses WHERE archive_id IS NULL)), false) AS gone
    FROM addresses
    WHERE archive_id IS NOT NULL
    GROUP BY ALL
), c AS (
    SELECT archive_id, chat_id, coalesce(bool_and(h.gone), false) AS gone
    FROM chats LEFT JOIN chat_handle_join USING (archive_id, chat_id) LEFT JOIN h USING (archive_id, handle_id)
    GROUP BY ALL
), m AS (
    SELECT archive_id, message_id, bool_or(h.gone) OR bool_and(c.gone) AS gone
    FROM messages
    LEFT JOIN h USING (archive_id, handle_id)
    LEFT JOIN chat_message_join USING (archive_id, message_id)
    LEFT JOIN c USING (archive_id, chat_id)
    GROUP BY ALL
), judged AS (
    SELECT archive_id, 'handles' AS table_name, gone FROM h
    UNION ALL SELECT archive_id, 'chats', gone FROM c
    UNION ALL SELECT archive_id, 'messages', gone FROM m
    UNION ALL SELECT archive_id, 'chat_handle_join', c.gone OR h.gone
    FROM chat_handle_join LEFT JOIN c USING (archive_id, chat_id) LEFT JOIN h USING (archive_id, handle_id)
    UNION ALL SELECT archive_id, 'chat_message_join', c.gone OR m.gone
    FROM chat_message_join LEFT JOIN c USING (archive_id, chat_id) LEFT JOIN m USING (archive_id, message_id)
)
SELECT archive_id, table_name, count(*) FILTER (gone IS NOT TRUE) AS kept_rows, count(*) FILTER (gone) AS erased_rows
FROM judged
GROUP BY ALL
