-- Each contact's five most used words among those that at most half of the archive's contacts use.
WITH used AS (
    SELECT archive_id, handle_id, word, count(*) AS occurrences
    FROM ${distinct_messages}
    JOIN ${message_words} USING (archive_id, message_id)
    GROUP BY ALL
), telling AS (
    SELECT *, count(*) OVER (PARTITION BY archive_id, word) AS contact_count
    FROM used
    QUALIFY 2 * contact_count <= count(DISTINCT handle_id) OVER (PARTITION BY archive_id)
)
SELECT archive_id, handle_id,
       (row_number() OVER (PARTITION BY archive_id, handle_id ORDER BY occurrences DESC, word))::INT AS rank,
       word, occurrences, contact_count
FROM telling
QUALIFY rank <= 5
