-- Delivered rows with their elapsed whole seconds and the cleaning rules that they break.
SELECT
    *,
    (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) // 1000000 AS seconds,
    year(pickup_datetime) IS DISTINCT FROM 2025 AS bad_pickup,
    trip_type <> 'fhv' AND (pu_location_id IS NULL OR do_location_id IS NULL) AS bad_location,
    dropoff_datetime IS NOT NULL AND (seconds BETWEEN 1 AND 86400) IS NOT TRUE AS bad_duration,
    trip_type <> 'fhv' AND (
        trip_distance > 0 AND NOT isnan(trip_distance)
        AND fare_amount >= 0 AND NOT isnan(fare_amount)
        AND total_amount > 0 AND NOT isnan(total_amount)) IS NOT TRUE AS bad_amounts,
    bad_pickup OR bad_location OR bad_duration OR bad_amounts AS rejected
FROM delivered_trips
