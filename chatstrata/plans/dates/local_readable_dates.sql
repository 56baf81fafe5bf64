-- The three dates of each message in its owner's time zone.
WITH instants AS (
    SELECT archive_id, message_id, kind, raw,
           ((raw::HUGEINT + 500 * sign(raw)::INT) // 1000)::BIGINT + 978307200000000 AS unix_us
    FROM messages UNPIVOT INCLUDE NULLS (raw FOR kind IN (date, date_delivered, date_read))
), zoned AS (
    SELECT instants.*, coalesce(zones.name, 'UTC') AS display_zone
    FROM instants
    LEFT JOIN archive_list USING (archive_id)
    LEFT JOIN pg_timezone_names() AS zones ON zones.name = time_zone
), shown AS (
    SELECT *, timezone(display_zone, timezone('UTC', make_timestamp(unix_us))) AS wall_clock,
           if(raw <> 0 AND unix_us <> 0, strftime(wall_clock, '%Y-%m-%d %H:%M:%S'), 'Unknown') AS reading
    FROM zoned
)
SELECT archive_id, message_id, display_zone, max(reading) FILTER (kind = 'date') AS sent_local,
       max(reading) FILTER (kind = 'date_delivered') AS delivered_local,
       max(reading) FILTER (kind = 'date_read') AS read_local
FROM shown
GROUP BY ALL
