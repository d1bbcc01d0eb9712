WITH listed AS (
    SELECT 'yellow' AS src, row_number() OVER () AS ordinal_position, * FROM (DESCRIBE yellow_trips)
    UNION ALL SELECT 'green', row_number() OVER (), * FROM (DESCRIBE green_trips)
    UNION ALL SELECT 'fhv', row_number() OVER (), * FROM (DESCRIBE fhv_trips)
    UNION ALL SELECT 'zones', row_number() OVER (), * FROM (DESCRIBE taxi_zones))
SELECT src, ordinal_position, column_name,
    CASE column_type
        WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type)
    END AS data_type
FROM listed
WHERE column_name <> 'file_month'
