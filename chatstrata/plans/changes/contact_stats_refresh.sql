-- A full recount before and after the update feed, where the two differ.
WITH new_messages AS ${updated_messages},
     new_placements AS ${updated_placements},
     new_stats AS (
         WITH messages AS (FROM new_messages), chat_message_join AS (FROM new_placements) FROM ${contact_stats}
     )
SELECT archive_id, handle_id, o.message_count AS old_message_count, n.message_count AS new_message_count,
       o.text_message_count AS old_text_message_count, n.text_message_count AS new_text_message_count,
       o.last_message_date AS old_last_message_date, n.last_message_date AS new_last_message_date
FROM ${contact_stats} AS o
JOIN new_stats AS n USING (archive_id, handle_id)
WHERE o.message_count <> n.message_count OR o.text_message_count <> n.text_message_count
   OR o.last_message_date IS DISTINCT FROM n.last_message_date
