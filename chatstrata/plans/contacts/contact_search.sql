-- The 50 busiest matches of each request.
WITH requests AS (
    SELECT *, '%' || translate(term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') || '%' AS pattern
    FROM search_requests
)
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY message_count DESC, handle_id))::INT AS rank,
       c.*
FROM ${active_contacts} AS c
JOIN ${folded_handles} USING (archive_id, handle_id)
JOIN requests USING (archive_id)
WHERE coalesce(term, '') = '' OR folded_id LIKE pattern OR folded_typed_id LIKE pattern
QUALIFY rank <= 50
