-- The 40 fact columns, with each row's file month and elapsed seconds.
SELECT
    trip.* EXCLUDE (bad_pickup, bad_location, bad_duration, bad_amounts, rejected),
    origin.* EXCLUDE (id),
    destination.* EXCLUDE (id),
    pickup_datetime::DATE AS pickup_date,
    year(pickup_datetime) AS pickup_year,
    month(pickup_datetime) AS pickup_month,
    dayofweek(pickup_datetime) + 1 AS pickup_dayofweek,
    dayname(pickup_datetime) AS pickup_dayname,
    hour(pickup_datetime) AS pickup_hour,
    if(isodow(pickup_datetime) > 5, 'weekend', 'weekday') AS day_type,
    seconds / 60 AS trip_duration_min,
    tip_amount / nullif(fare_amount, 0) AS tip_rate
FROM flagged_trips AS trip
LEFT JOIN taxi_zones AS origin (id, pickup_borough, pickup_zone, pickup_service_zone)
    ON origin.id = pu_location_id
LEFT JOIN taxi_zones AS destination (id, dropoff_borough, dropoff_zone, dropoff_service_zone)
    ON destination.id = do_location_id
WHERE NOT rejected
