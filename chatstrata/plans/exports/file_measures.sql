-- The record count, size and hash that each contact's CSV file must have.
WITH records AS (
    SELECT archive_id, handle_id, seq,
           list_transform(
               [date, sender, message, service, has_attachments, message_type],
               lambda field: if(regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"', field)
           ) AS fields
    FROM ${export_rows}
), files AS (
    SELECT archive_id, handle_id, count(*) AS record_count,
           'date,sender,message,service,has_attachments,message_type' || chr(13) || chr(10)
               || string_agg(array_to_string(fields, ',') || chr(13) || chr(10), '' ORDER BY seq) AS body
    FROM records
    GROUP BY archive_id, handle_id
)
SELECT archive_id, handle_id, record_count, strlen(body) AS byte_count, sha256(body) AS sha256 FROM files
