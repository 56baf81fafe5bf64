-- The files of the selected contacts before and after the update feed.
WITH new_messages AS ${updated_messages},
     new_placements AS ${updated_placements},
     new_files AS (
         WITH messages AS (FROM new_messages), chat_message_join AS (FROM new_placements) FROM ${file_measures}
     )
SELECT archive_id, handle_id,
       CASE WHEN n.sha256 IS NULL THEN 'removed' WHEN n.sha256 = o.sha256 THEN 'unchanged' ELSE 'rewritten' END
           AS outcome,
       o.record_count AS old_record_count, coalesce(n.record_count, 0) AS new_record_count, n.sha256
FROM ${file_measures} AS o
SEMI JOIN ${best_match} USING (archive_id, handle_id)
LEFT JOIN new_files AS n USING (archive_id, handle_id)
