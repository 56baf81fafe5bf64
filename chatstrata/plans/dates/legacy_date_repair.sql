-- The messages with a date in seconds, after repair.
WITH repaired AS (
    SELECT archive_id, message_id,
           date * if(date BETWEEN 1 AND 4000000000, 1000000000, 1) AS date,
           date_delivered * if(date_delivered BETWEEN 1 AND 4000000000, 1000000000, 1) AS date_delivered,
           date_read * if(date_read BETWEEN 1 AND 4000000000, 1000000000, 1) AS date_read,
           len(list_filter([date, date_delivered, date_read], lambda raw: raw BETWEEN 1 AND 4000000000))::INT
               AS repaired_values
    FROM messages
)
SELECT repaired.*, readable_date
FROM repaired
JOIN (WITH messages AS (FROM repaired) FROM ${timestamp_normalization}) USING (archive_id, message_id)
WHERE repaired_values > 0
