-- Logged replies with their statement and explanation.
WITH patterns AS (
    SELECT '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$' AS padding, '^```[A-Za-z]*|```$' AS fence, *
    FROM model_replies),
texts AS (
    SELECT *,
        coalesce(reply, '').regexp_replace(padding, '', 'g').regexp_replace(fence, '', 'g')
            .regexp_replace(padding, '', 'g') AS body,
        body.regexp_replace('"([^"\\]|\\.)*"', '""', 'g') AS outline,
        -- DuckDB's parser allows trailing commas, NaN and Infinity, which strict JSON does not.
        if(body LIKE '{%' AND json_valid(body)
            AND NOT regexp_matches(outline, '(?i),\s*[\]}]|nan|inf'), body, NULL) AS object
    FROM patterns)
SELECT request_id, asked_at,
    if(object IS NULL, body,
        coalesce(object ->> '$.sql', '').regexp_replace(padding, '', 'g')
            .regexp_replace(fence, '', 'g').regexp_replace(padding, '', 'g')) AS sql,
    coalesce(object ->> '$.explanation', '').regexp_replace(padding, '', 'g') AS explanation
FROM texts
