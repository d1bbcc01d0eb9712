SELECT trip_type, count(COLUMNS([
    'rows_total', 'null_location', 'null_pickup_ts', 'pickup_outside_2025',
    'dropoff_before_pickup', 'duration_over_24h']))
FROM row_defects
GROUP BY trip_type
ORDER BY trip_type
