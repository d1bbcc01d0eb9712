SELECT trip_type, trips AS num_rows, pct AS pct_of_total
FROM volume_by_type
ORDER BY num_rows DESC, trip_type
