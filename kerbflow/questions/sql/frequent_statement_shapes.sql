SELECT
    sql_text.regexp_replace('^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g').rtrim(';').lower()
        .regexp_replace('''[^'']*''', '?', 'g')
        .regexp_replace('\b[0-9][0-9.]*', '?', 'g')
        .regexp_replace('[\t-\r ]+', ' ', 'g')
        .regexp_replace('\?([, ]*\?)+', '?', 'g')
        .rtrim(' ') AS shape,
    count() AS statements
FROM submitted_queries JOIN screen_queries USING (query_id)
WHERE is_valid
GROUP BY shape
ORDER BY statements DESC, shape
LIMIT 20
