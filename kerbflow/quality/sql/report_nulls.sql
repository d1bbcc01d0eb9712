SELECT count() AS rows_total,
    count() - count(pickup_borough) AS null_pickup_borough,
    count() - count(dropoff_borough) AS null_dropoff_borough,
    count() - count(trip_distance) AS null_distance,
    count() - count(fare_amount) AS null_fare,
    count() - count(dropoff_datetime) AS null_dropoff_ts,
    count() - count(tip_rate) AS null_tip_rate
FROM fact_trips
