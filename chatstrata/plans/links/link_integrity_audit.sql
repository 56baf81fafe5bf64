-- One row per faulty row, counted by archive and finding.
SELECT archive_id, finding, count(*) AS row_count
FROM (
    SELECT archive_id, 'member_without_chat' AS finding
    FROM chat_handle_join ANTI JOIN chats USING (archive_id, chat_id)
    UNION ALL
    SELECT archive_id, 'member_without_handle' FROM chat_handle_join ANTI JOIN handles USING (archive_id, handle_id)
    UNION ALL
    SELECT archive_id, 'placement_without_chat' FROM chat_message_join ANTI JOIN chats USING (archive_id, chat_id)
    UNION ALL
    SELECT archive_id, 'placement_without_message'
    FROM chat_message_join ANTI JOIN messages USING (archive_id, message_id)
    UNION ALL
    SELECT archive_id, 'repeated_member' FROM chat_handle_join
    QUALIFY row_number() OVER (PARTITION BY archive_id, chat_id, handle_id) > 1
    UNION ALL
    SELECT archive_id, 'repeated_placement' FROM chat_message_join
    QUALIFY row_number() OVER (PARTITION BY archive_id, chat_id, message_id) > 1
    UNION ALL
    SELECT archive_id, 'chat_without_member' FROM chats ANTI JOIN ${chat_members} USING (archive_id, chat_id)
    UNION ALL
    SELECT archive_id, 'chat_without_message' FROM chats ANTI JOIN ${chat_messages} USING (archive_id, chat_id)
    UNION ALL
    SELECT archive_id, 'handle_without_chat' FROM handles ANTI JOIN ${chat_members} USING (archive_id, handle_id)
)
GROUP BY ALL
