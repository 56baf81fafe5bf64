-- Each chat's puts, split at gaps of more than an hour, once the whole feed has arrived.
WITH gaps AS (
    SELECT *,
           captured_us - lag(captured_us) OVER (PARTITION BY archive_id, chat_id ORDER BY captured_us, update_id) AS gap
    FROM ${distinct_updates}
    WHERE is_valid AND change_kind = 'put' AND chat_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 3600000000)
                  OVER (PARTITION BY archive_id, chat_id ORDER BY captured_us, update_id) AS session_no
    FROM gaps
)
SELECT archive_id, chat_id, min(captured_us) AS start_us, max(captured_us) AS end_us, count(*) AS update_count,
       count(DISTINCT message_id) AS message_count
FROM numbered
GROUP BY archive_id, chat_id, session_no
