WITH split AS (
    SELECT line_no, [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM zone_csv_lines
    WHERE line_no > (SELECT min(line_no) FROM zone_csv_lines)
        AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){4}'))
SELECT line_no, try_cast(fields[1] AS BIGINT) AS LocationID, fields[2] AS Borough,
    fields[3] AS "Zone", fields[4] AS service_zone
FROM split
WHERE regexp_full_match(fields[1], '[+-]?[0-9]+') AND LocationID IS NOT NULL
