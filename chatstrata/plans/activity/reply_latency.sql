-- The delays between consecutive messages of opposite direction.
WITH replies AS (
    SELECT archive_id, chat_id, if(outgoing, 'me', 'them') AS replier, date - lag(date) OVER chat AS delay
    FROM ${chat_messages}
    WHERE date > 0
    WINDOW chat AS (PARTITION BY archive_id, chat_id ORDER BY date, message_id)
    QUALIFY outgoing <> lag(outgoing) OVER chat
)
SELECT archive_id, chat_id, replier, len(delays) AS reply_count, delays[(reply_count + 1) // 2] AS median_ns,
       delays[(9 * reply_count + 9) // 10] AS p90_ns, delays[reply_count] AS max_ns
FROM (SELECT archive_id, chat_id, replier, list(delay ORDER BY delay) AS delays FROM replies GROUP BY ALL)
