SELECT trip_type, file_month, count(COLUMNS([
    'rows_total', 'null_location', 'null_pickup_ts', 'pickup_outside_2025',
    'dropoff_before_pickup', 'duration_over_24h', 'rejected_rows']))
FROM row_defects
GROUP BY trip_type, file_month
