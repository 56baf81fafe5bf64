-- Messages per contact and UTC month.
WITH months AS (
    SELECT archive_id, handle_id, readable_date[1:7] AS month,
           12 * readable_date[1:4]::INT + readable_date[6:7]::INT AS month_no, count(*) AS total,
           count(*) FILTER (outgoing) AS outgoing_count, count(*) FILTER (NOT outgoing) AS incoming_count
    FROM ${contact_messages}
    JOIN ${timestamp_normalization} USING (archive_id, message_id)
    WHERE date > 0
    GROUP BY ALL
)
SELECT m.archive_id, m.handle_id, m.month, m.outgoing_count, m.incoming_count,
       (sum(m.total) OVER (PARTITION BY m.archive_id, m.handle_id ORDER BY m.month))::BIGINT AS running_count,
       m.total - coalesce(b.total, 0) AS monthly_change
FROM months AS m
LEFT JOIN months AS b ON b.archive_id = m.archive_id AND b.handle_id = m.handle_id AND b.month_no = m.month_no - 1
