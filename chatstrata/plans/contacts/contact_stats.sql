-- Path totals of every handle.
SELECT archive_id, handle_id, id AS contact_identifier, uncanonicalized_id, service,
       coalesce(paths, 0) AS message_count, coalesce(text_paths, 0) AS text_message_count, last_message_date,
       paths IS NOT NULL AS active
FROM handles
LEFT JOIN (
    SELECT archive_id, p.handle_id, count(*) AS paths, count(*) FILTER (text <> '') AS text_paths,
           max(date) AS last_message_date
    FROM ${contact_message_links} AS p
    JOIN messages USING (archive_id, message_id)
    GROUP BY ALL
) USING (archive_id, handle_id)
