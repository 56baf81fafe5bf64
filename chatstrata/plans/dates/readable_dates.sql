-- Raw dates next to their reading in UTC.
SELECT archive_id, message_id, date, readable_date
FROM messages
JOIN ${timestamp_normalization} USING (archive_id, message_id)
