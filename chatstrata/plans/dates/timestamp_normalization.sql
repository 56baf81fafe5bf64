-- Raw dates as Unix microseconds and as UTC seconds.
SELECT archive_id, message_id, ((date::HUGEINT + 500 * sign(date)::INT) // 1000)::BIGINT + 978307200000000 AS sent_us,
       if(date <> 0 AND sent_us <> 0, strftime(make_timestamp(sent_us), '%Y-%m-%d %H:%M:%S'), 'Unknown')
           AS readable_date
FROM messages
