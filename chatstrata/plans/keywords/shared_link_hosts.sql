-- Links per host.
WITH runs AS (
    SELECT archive_id, message_id, unnest(regexp_extract_all(folded_text, 'https?://([a-z0-9.-]+)', 1)) AS run
    FROM ${folded_texts}
)
SELECT regexp_replace(rtrim(run, '.'), '^www\.', '') AS host, count(*) AS link_count,
       count(DISTINCT (archive_id, message_id)) AS message_count, count(DISTINCT archive_id) AS archive_count,
       min(date) FILTER (date > 0) AS first_date
FROM runs
JOIN messages USING (archive_id, message_id)
WHERE host <> ''
GROUP BY ALL
