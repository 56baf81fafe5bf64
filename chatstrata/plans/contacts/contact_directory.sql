-- One row per address.
SELECT address, first(id ORDER BY uses DESC, id) AS usual_spelling, count(*) AS handle_count,
       count(DISTINCT archive_id) AS archive_count, sum(message_count)::BIGINT AS message_count,
       max(last_message_date) AS last_message_date
FROM (SELECT *, count(*) OVER (PARTITION BY id) AS uses FROM ${folded_handles} WHERE address IS NOT NULL)
JOIN ${contact_stats} USING (archive_id, handle_id)
GROUP BY address
