-- All delays per service and receipt, in ascending order.
SELECT coalesce(nullif(service, ''), 'Unknown') AS service, replace(kind, 'date_', '') AS receipt,
       list_sort(list(received - date)) AS delays
FROM messages UNPIVOT (received FOR kind IN (date_delivered, date_read))
WHERE date > 0 AND received >= date
GROUP BY ALL
