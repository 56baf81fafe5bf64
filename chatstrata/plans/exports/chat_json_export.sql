-- Every line of every chat's transcript.
WITH parents AS (
    SELECT archive_id, guid AS reply_to_guid, min(message_id) AS parent_id FROM messages GROUP BY ALL
), standing AS (
    SELECT archive_id, target_message_id AS message_id,
           string_agg(reaction_type || ':' || reaction_count, ',' ORDER BY reaction_type) AS reactions
    FROM ${reaction_tally}
    GROUP BY ALL
), placed AS (
    SELECT DISTINCT archive_id, chat_id, message_id FROM chat_message_join JOIN chats USING (archive_id, chat_id)
)
SELECT archive_id, chat_id,
       row_number() OVER (PARTITION BY archive_id, chat_id ORDER BY messages.date NULLS FIRST, message_id) AS seq,
       message_id, readable_date, if(is_from_me <> 0, 'Me', handles.id) AS sender,
       if(decoded_text <> '' AND text_source IS DISTINCT FROM 'text', decoded_text, display_text) AS message,
       parent_id, coalesce(reactions, '') AS reactions
FROM placed
JOIN messages USING (archive_id, message_id)
JOIN ${timestamp_normalization} USING (archive_id, message_id)
JOIN ${text_recovery} USING (archive_id, message_id)
JOIN ${display_text} USING (archive_id, message_id)
LEFT JOIN ${rich_text_decode} USING (archive_id, message_id)
LEFT JOIN handles USING (archive_id, handle_id)
LEFT JOIN parents USING (archive_id, reply_to_guid)
LEFT JOIN standing USING (archive_id, message_id)
