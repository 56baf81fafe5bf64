-- The printable run of each rich-text body compared with its decoded string.
SELECT archive_id,
       CASE WHEN status <> 'ok' THEN 'undecodable'
            WHEN blob_text IS NULL THEN 'lost'
            WHEN blob_text = decoded_text THEN 'exact'
            WHEN contains(blob_text, decoded_text) THEN 'padded'
            ELSE 'partial' END AS outcome,
       count(*) AS message_count, count(*) FILTER (text_source IS DISTINCT FROM 'text') AS exposed_count,
       sum(coalesce(strlen(decoded_text), 0))::BIGINT AS decoded_bytes
FROM ${rich_text_decode}
JOIN ${blob_text_recovery} USING (archive_id, message_id)
JOIN ${text_recovery} USING (archive_id, message_id)
WHERE blob_column = 'attributedbody'
GROUP BY ALL
