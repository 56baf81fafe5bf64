-- Readable file names and whether they collide.
SELECT *, count(*) OVER (PARTITION BY archive_id, file_name) > 1 AS name_collides
FROM (
    SELECT archive_id, handle_id, id AS contact_identifier,
           'messages_' || rtrim(regexp_replace(coalesce(id, 'None'), '[^\pL\pN _-]', '', 'g'), ' ')
               || '_20250201_000000.csv' AS file_name,
           count(*) AS record_count
    FROM ${distinct_messages}
    JOIN handles USING (archive_id, handle_id)
    GROUP BY ALL
)
