-- Text sources per month and service, with a subtotal per service.
SELECT coalesce(period, 'all') AS month, service, count(*) AS message_count,
       count(*) FILTER (text_source = 'text') AS from_text,
       count(*) FILTER (text_source = 'attributedbody') AS from_attributedbody,
       count(*) FILTER (text_source = 'payload_data') AS from_payload,
       count(*) FILTER (text_source IS NULL) AS unreadable, count(text_source) / count(*) AS readable_share
FROM (
    SELECT readable_date[1:7] AS period, coalesce(nullif(service, ''), 'Unknown') AS service, text_source
    FROM messages
    JOIN ${text_recovery} USING (archive_id, message_id)
    JOIN ${timestamp_normalization} USING (archive_id, message_id)
)
GROUP BY service, ROLLUP (period)
