-- The hit that each request selects.
WITH hits AS ${contact_search}
SELECT r.request_id, r.archive_id,
       CASE WHEN n.hits IS NULL THEN 'no_match' WHEN h.rank IS NULL THEN 'bad_selection' ELSE 'selected' END AS status,
       coalesce(n.hits, 0)::INT AS hit_count, h.handle_id, h.contact_identifier, h.message_count
FROM search_requests AS r
LEFT JOIN (SELECT request_id, count(*) AS hits FROM hits GROUP BY ALL) AS n ON n.request_id = r.request_id
LEFT JOIN hits AS h ON h.request_id = r.request_id AND h.rank = coalesce(r.selection, 1)
