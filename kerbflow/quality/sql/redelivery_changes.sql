WITH earlier AS (SELECT * EXCLUDE (delivery) FROM read_drifting_feed WHERE delivery = 'first'),
later AS (SELECT * EXCLUDE (delivery) FROM read_drifting_feed WHERE delivery = 'second'),
fates AS (
    SELECT *, 'unchanged' AS fate FROM (FROM earlier INTERSECT ALL FROM later)
    UNION ALL SELECT *, 'withdrawn' FROM (FROM earlier EXCEPT ALL FROM later)
    UNION ALL SELECT *, 'added' FROM (FROM later EXCEPT ALL FROM earlier))
SELECT trip_type, file_month,
    count() FILTER (fate <> 'added') AS rows_before,
    count() FILTER (fate <> 'withdrawn') AS rows_after,
    count() FILTER (fate = 'unchanged') AS unchanged_rows,
    count() FILTER (fate = 'withdrawn') AS withdrawn_rows,
    count() FILTER (fate = 'added') AS added_rows
FROM fates
GROUP BY ALL
HAVING rows_after > 0
