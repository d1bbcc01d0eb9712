SELECT trip_type, count(COLUMNS([
    'rows_total', 'distance_zero_or_neg', 'distance_over_100mi', 'fare_negative',
    'total_zero_or_neg', 'passenger_zero']))
FROM row_defects
WHERE trip_type <> 'fhv'
GROUP BY trip_type
ORDER BY trip_type
