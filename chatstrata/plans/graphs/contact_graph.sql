-- Distinct messages per pair of owner and contact address.
WITH owners AS (
    WITH handles AS (SELECT archive_id, owner_address AS id, '' AS uncanonicalized_id FROM archive_list)
    SELECT archive_id, address AS owner_address FROM ${folded_handles}
)
SELECT owner_address, address AS contact_address, count(DISTINCT guid) AS message_count,
       count(DISTINCT guid) FILTER (outgoing) AS outgoing_count, count(DISTINCT archive_id) AS archive_count
FROM ${contact_messages}
JOIN ${folded_handles} USING (archive_id, handle_id)
JOIN owners USING (archive_id)
WHERE owner_address <> address
GROUP BY ALL
