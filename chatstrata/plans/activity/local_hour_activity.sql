-- Messages per archive, local weekday and hour.
SELECT *, (outgoing_count + incoming_count) / sum(outgoing_count + incoming_count) OVER (PARTITION BY archive_id)
           AS archive_share
FROM (
    SELECT archive_id, isodow(sent_local::TIMESTAMP)::INT AS weekday, hour(sent_local::TIMESTAMP)::INT AS local_hour,
           count(*) FILTER (is_from_me <> 0) AS outgoing_count,
           count(*) FILTER (coalesce(is_from_me, 0) = 0) AS incoming_count
    FROM messages
    JOIN ${local_readable_dates} USING (archive_id, message_id)
    WHERE date > 0
    GROUP BY ALL
)
