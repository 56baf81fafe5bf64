-- The messages at most two places from a hit in their chat.
WITH numbered AS (
    SELECT archive_id, chat_id, message_id, outgoing, coalesce(hit, false) AS is_hit,
           row_number() OVER (PARTITION BY archive_id, chat_id ORDER BY date NULLS FIRST, message_id) AS seq
    FROM ${chat_messages}
    LEFT JOIN (SELECT DISTINCT archive_id, message_id, true AS hit FROM ${keyword_search})
        USING (archive_id, message_id)
), near AS (
    FROM numbered
    QUALIFY bool_or(is_hit) OVER (
        PARTITION BY archive_id, chat_id ORDER BY seq ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING
    )
)
SELECT archive_id, chat_id, seq, message_id,
       dense_rank() OVER (PARTITION BY archive_id, chat_id ORDER BY skipped) AS passage_no,
       is_hit, outgoing, readable_date, display_text
FROM (SELECT *, seq - row_number() OVER (PARTITION BY archive_id, chat_id ORDER BY seq) AS skipped FROM near)
JOIN ${readable_messages} USING (archive_id, message_id)
