-- The first text that stored text, rich text or payload yields.
WITH from_blobs AS (
    SELECT archive_id, message_id, min(blob_column) AS blob_source, arg_min(blob_text, blob_column) AS first_text
    FROM ${blob_text_recovery}
    WHERE blob_text IS NOT NULL
    GROUP BY ALL
)
SELECT archive_id, message_id, coalesce(clean_text, first_text) AS extracted_text,
       if(clean_text IS NULL, blob_source, 'text') AS text_source
FROM ${plain_text_cleanup}
LEFT JOIN from_blobs USING (archive_id, message_id)
