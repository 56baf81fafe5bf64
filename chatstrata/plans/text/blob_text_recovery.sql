-- The text of each blob. As a string, a blob shows quotes, backslashes and unprintable bytes like \x1F.
WITH blobs AS (
    SELECT archive_id, message_id, blob_column, data,
           regexp_replace(data::VARCHAR, '\\x([0189A-F].|7F)', chr(10), 'g')
               .replace('\x22', '"').replace('\x27', '''').replace('\x5C', '\') AS printable
    FROM messages UNPIVOT (data FOR blob_column IN (attributedbody, payload_data))
), examined AS (
    SELECT *,
           list_filter(
               string_split(printable, chr(10)),
               lambda run: length(run) >= 21 AND NOT starts_with(run, 'NS') AND NOT starts_with(run, '__kIM')
           ) AS runs,
           CASE WHEN octet_length(data) = 0 THEN 'empty'
                WHEN regexp_matches(printable, 'NS(Mutable)?AttributedString') THEN 'rich'
                WHEN try(decode(data)) IS NOT NULL THEN 'utf8'
                ELSE 'opaque' END AS blob_kind
    FROM blobs
)
SELECT archive_id, message_id, blob_column, octet_length(data) AS byte_length, blob_kind,
       CASE blob_kind WHEN 'rich' THEN runs[list_position(lengths, list_max(lengths))]
                      WHEN 'utf8' THEN try(decode(data)) END AS blob_text
FROM (SELECT *, list_transform(runs, lambda run: length(run)) AS lengths FROM examined)
