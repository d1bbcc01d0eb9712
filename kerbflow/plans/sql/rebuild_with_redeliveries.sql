SELECT trip_type, pickup_date, trips_after AS trips, total_after AS total_sum
FROM replace_redelivered_months
WHERE trips_after > 0
