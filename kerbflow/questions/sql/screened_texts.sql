-- The screen's reason for every distinct text that was submitted or extracted from a reply.
WITH texts AS (
    SELECT sql,
        sql.regexp_replace('^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g').rtrim(';') AS body,
        regexp_extract_all(upper(body), '[\pL\pN_]+') AS words
    FROM (SELECT coalesce(sql_text, '') AS sql FROM submitted_queries
        UNION SELECT sql FROM read_replies))
SELECT sql,
    CASE
        WHEN sql = '' THEN 'empty'
        WHEN contains(body, ';') THEN 'multiple_statements'
        WHEN upper(regexp_extract(body, '^[A-Za-z]*')) NOT IN ('SELECT', 'WITH') THEN 'not_select'
        ELSE coalesce('forbidden:' || list_filter([
            'INSERT', 'UPDATE', 'DELETE', 'DROP', 'CREATE', 'ALTER', 'MERGE', 'TRUNCATE', 'GRANT',
            'REVOKE'], lambda word: word IN words)[1], 'ok')
    END AS reason
FROM texts
