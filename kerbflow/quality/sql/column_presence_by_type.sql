SELECT trip_type, column_name,
    count() AS rows_total,
    count(cell) AS filled_rows,
    CASE filled_rows WHEN rows_total THEN 'always' WHEN 0 THEN 'never' ELSE 'sometimes' END
        AS presence
FROM (SELECT COLUMNS(*)::VARCHAR FROM build_trips_analytics)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE trip_type)))
GROUP BY trip_type, column_name
