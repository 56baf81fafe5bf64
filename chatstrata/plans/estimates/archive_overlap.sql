-- The exact Jaccard overlap of every two archives that share a guid.
WITH guids AS (
    SELECT *, count(*) OVER (PARTITION BY archive_id) AS size
    FROM (SELECT DISTINCT archive_id, guid FROM messages WHERE guid IS NOT NULL)
)
SELECT a.archive_id AS archive_a, b.archive_id AS archive_b, count(*) / (a.size + b.size - count(*)) AS overlap
FROM guids AS a
JOIN guids AS b ON a.guid = b.guid AND a.archive_id < b.archive_id
GROUP BY a.archive_id, b.archive_id, a.size, b.size
