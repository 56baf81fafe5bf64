-- The actual volume of the last four weeks of 2024 and the mean of the eight same weekdays before.
WITH sent AS (
    SELECT coalesce(nullif(service, ''), 'Unknown') AS service, try_cast(readable_date[1:10] AS DATE) AS day
    FROM messages
    JOIN ${timestamp_normalization} USING (archive_id, message_id)
    WHERE date > 0
), horizon AS (
    SELECT service, DATE '2024-12-04' + unnest(range(28))::INT AS target
    FROM (SELECT DISTINCT service FROM sent WHERE day < DATE '2024-12-04')
)
SELECT service, target::VARCHAR AS forecast_day, count(*) FILTER (day = target) AS actual,
       count(*) FILTER (isodow(day) = isodow(target) AND DATE '2024-12-04' - day BETWEEN 1 AND 56) / 8 AS baseline
FROM horizon
JOIN sent USING (service)
GROUP BY service, target
