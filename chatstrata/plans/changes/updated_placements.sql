-- The placements after the update feed.
FROM chat_message_join
UNION ALL (
    SELECT archive_id, chat_id, message_id FROM ${winning_updates} WHERE change_kind = 'put' AND chat_id IS NOT NULL
    EXCEPT
    FROM chat_message_join
)
