-- The length-prefixed string of each rich-text body, read from its hex digits.
WITH tails AS (
    SELECT archive_id, message_id,
           regexp_extract(hex(attributedbody), '^(?:..)*?' || hex('NSString') || '(?:..)*?(84012B.*)', 1) AS tail
    FROM messages
    WHERE regexp_matches(attributedbody::VARCHAR, 'NS(Mutable)?AttributedString')
), spans AS (
    SELECT *, substr(tail || '0000000000', 7, 10) AS head, head[1:2] AS first_byte,
           CASE first_byte WHEN '81' THEN 13 WHEN '82' THEN 17 ELSE 9 END AS first_digit,
           2 * ('0x' || CASE first_byte WHEN '81' THEN head[5:6] || head[3:4]
                                        WHEN '82' THEN head[9:10] || head[7:8] || head[5:6] || head[3:4]
                                        ELSE first_byte END)::BIGINT AS digits
    FROM tails
), strings AS (
    SELECT *, try(decode(unhex(substr(tail, first_digit, least(digits, length(tail)))))) AS string FROM spans
)
SELECT archive_id, message_id,
       CASE WHEN tail = '' OR first_byte = '80' OR first_byte > '82' THEN 'no_string'
            WHEN first_digit + digits - 1 > length(tail) THEN 'truncated'
            WHEN string IS NULL THEN 'invalid'
            ELSE 'ok' END AS status,
       if(status = 'ok', string, NULL) AS decoded_text
FROM strings
