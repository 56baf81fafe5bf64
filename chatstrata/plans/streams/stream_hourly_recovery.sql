-- Updates per hour once the whole feed has arrived.
SELECT strftime(captured_at, '%Y-%m-%d %H:00:00') AS hour_start, count(*) FILTER (is_put) AS put_count,
       count(*) FILTER (is_valid AND NOT is_put) AS delete_count, count(*) FILTER (NOT is_valid) AS invalid_count,
       count(*) FILTER (is_put AND text_source <> 'text') AS blob_count,
       count(*) FILTER (is_put AND text_source IS NULL) AS unreadable_count
FROM (SELECT *, is_valid AND change_kind = 'put' AS is_put FROM ${distinct_updates})
GROUP BY ALL
