-- Dates by class, with the plausible ones that arrived late.
WITH classified AS (
    SELECT archive_id, message_id, date,
           CASE WHEN coalesce(date, 0) = 0 THEN 'missing'
                WHEN date < 0 THEN 'negative'
                WHEN date <= 4000000000 THEN 'seconds'
                WHEN date > (epoch_us(copied_at) - 978307200000000)::HUGEINT * 1000 THEN 'future'
                ELSE 'plausible' END AS date_class
    FROM messages
    LEFT JOIN archive_list USING (archive_id)
)
SELECT archive_id, date_class, count(*) AS message_count, min(date) AS min_date, max(date) AS max_date,
       count(*) FILTER (date_class = 'plausible' AND newest::HUGEINT - date > 3600000000000) AS late_count
FROM (SELECT *, max(date) OVER (PARTITION BY archive_id, date_class ORDER BY message_id) AS newest FROM classified)
GROUP BY ALL
