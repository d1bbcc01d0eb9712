-- Each delivered row with a 1 for every defect that it has, and null for the others.
SELECT trip_type, file_month, pickup_datetime,
    1 AS rows_total,
    if(pu_location_id IS NULL OR do_location_id IS NULL, 1, NULL) AS null_location,
    if(pickup_datetime IS NULL, 1, NULL) AS null_pickup_ts,
    if(year(pickup_datetime) <> 2025, 1, NULL) AS pickup_outside_2025,
    if(do_location_id IS NULL, 1, NULL) AS null_dolocation,
    if(dropoff_datetime IS NULL, 1, NULL) AS null_dropoff,
    if(pickup_datetime > dropoff_datetime, 1, NULL) AS dropoff_before_pickup,
    if(seconds >= 86460, 1, NULL) AS duration_over_24h,
    if(trip_distance <= 0, 1, NULL) AS distance_zero_or_neg,
    if(trip_distance > 100 AND NOT isnan(trip_distance), 1, NULL) AS distance_over_100mi,
    if(fare_amount < 0, 1, NULL) AS fare_negative,
    if(total_amount <= 0, 1, NULL) AS total_zero_or_neg,
    if(passenger_count = 0, 1, NULL) AS passenger_zero,
    if(rejected, 1, NULL) AS rejected_rows
FROM flagged_trips
