-- One history per archive and address.
WITH reached AS (
    SELECT archive_id, address, message_id, date, outgoing, min(handle_id) AS handle_id
    FROM ${contact_messages}
    JOIN ${folded_handles} USING (archive_id, handle_id)
    WHERE address IS NOT NULL
    GROUP BY ALL
)
SELECT archive_id, address,
       row_number() OVER (PARTITION BY archive_id, address ORDER BY date NULLS FIRST, message_id) AS seq,
       message_id, handle_id, readable_date, if(outgoing, 'Me', address) AS sender, display_text
FROM reached
JOIN ${readable_messages} USING (archive_id, message_id)
