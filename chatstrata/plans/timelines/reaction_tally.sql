-- The last reaction of each person to each message, counted if it is an add.
WITH events AS (
    SELECT archive_id, message_id, date, associated_message_type AS reaction_type,
           regexp_extract(associated_message_guid, '[^/:]*$') AS target_guid,
           if(is_from_me <> 0, 'owner', handle_id::VARCHAR) AS reactor
    FROM messages
    WHERE associated_message_type BETWEEN 2000 AND 2005 OR associated_message_type BETWEEN 3000 AND 3005
), last_events AS (
    FROM events
    WHERE target_guid <> ''
    QUALIFY row_number() OVER (
        PARTITION BY archive_id, target_guid, reactor ORDER BY date DESC NULLS LAST, message_id DESC
    ) = 1
), targets AS (
    SELECT archive_id, guid AS target_guid, min(message_id) AS target_message_id,
           arg_min(display_text, message_id) AS target_text
    FROM messages
    JOIN ${display_text} USING (archive_id, message_id)
    GROUP BY ALL
)
SELECT archive_id, target_guid, reaction_type, count(*) AS reaction_count, target_message_id, target_text
FROM last_events
LEFT JOIN targets USING (archive_id, target_guid)
WHERE reaction_type < 3000
GROUP BY ALL
