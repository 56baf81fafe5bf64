-- The words with at least a thousandth of all occurrences.
SELECT word, count(*) AS count_estimate, (sum(count(*)) OVER ())::BIGINT AS total_words
FROM ${message_words}
GROUP BY word
QUALIFY 1000 * count_estimate >= total_words
