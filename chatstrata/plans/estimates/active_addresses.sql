-- The exact numbers of paths and distinct addresses per period.
SELECT period, count(*) AS path_count, count(DISTINCT address) AS address_count
FROM (
    SELECT address, unnest([readable_date[1:7], readable_date[1:4], 'all']) AS period
    FROM ${contact_message_links}
    JOIN ${folded_handles} USING (archive_id, handle_id)
    JOIN ${readable_dates} USING (archive_id, message_id)
    WHERE date > 0 AND address IS NOT NULL
)
GROUP BY period
