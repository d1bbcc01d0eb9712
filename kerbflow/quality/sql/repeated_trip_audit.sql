WITH alike AS (
    SELECT * EXCLUDE (file_month), count() AS copies, count(DISTINCT file_month) AS files
    FROM delivered_trips
    GROUP BY ALL)
SELECT trip_type,
    sum(copies)::BIGINT AS rows_total,
    count() AS distinct_rows,
    rows_total - distinct_rows AS surplus_rows,
    count() FILTER (copies > 1) AS repeated_groups,
    count() FILTER (files > 1) AS cross_file_groups,
    max(copies) AS max_copies
FROM alike
GROUP BY trip_type
