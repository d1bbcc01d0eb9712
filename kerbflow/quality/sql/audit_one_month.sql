SELECT trip_type, count(COLUMNS(* EXCLUDE (
    trip_type, file_month, pickup_datetime, null_pickup_ts, pickup_outside_2025, rejected_rows)))
FROM row_defects
WHERE year(pickup_datetime) = 2025 AND month(pickup_datetime) = 1
GROUP BY trip_type
ORDER BY trip_type
