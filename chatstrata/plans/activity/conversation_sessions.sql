-- Each contact's messages, split at gaps of more than an hour.
WITH gaps AS (
    SELECT *, date - lag(date) OVER (PARTITION BY archive_id, handle_id ORDER BY date, message_id) AS gap
    FROM ${contact_messages}
    WHERE date > 0
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 3600000000000)
                  OVER (PARTITION BY archive_id, handle_id ORDER BY date, message_id) AS session_no
    FROM gaps
)
SELECT archive_id, handle_id, session_no, min(date) AS start_date, max(date) AS end_date, count(*) AS message_count,
       count(*) FILTER (outgoing) AS outgoing_count, first(outgoing ORDER BY date, message_id) AS opened_by_me
FROM numbered
GROUP BY ALL
