-- Runs of consecutive active days.
WITH days AS (
    SELECT DISTINCT archive_id, handle_id, readable_date[1:10]::DATE AS day
    FROM ${contact_messages}
    JOIN ${timestamp_normalization} USING (archive_id, message_id)
    WHERE date > 0
), marked AS (
    SELECT *, day - (row_number() OVER contact)::INT AS run, day - lag(day) OVER contact - 1 AS silence
    FROM days
    WINDOW contact AS (PARTITION BY archive_id, handle_id ORDER BY day)
), runs AS (
    SELECT archive_id, handle_id, run, count(*) AS length, min(day) AS first_day, max(day) AS last_day,
           max(silence) AS silence
    FROM marked
    GROUP BY ALL
)
SELECT archive_id, handle_id, sum(length)::BIGINT AS active_days, max(length) AS longest_streak,
       first(first_day ORDER BY length DESC, first_day)::VARCHAR AS streak_start,
       coalesce(max(silence), 0) AS longest_silence, max(last_day)::VARCHAR AS last_active
FROM runs
GROUP BY archive_id, handle_id
