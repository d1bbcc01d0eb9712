SELECT pu_location_id, do_location_id, pickup_zone, dropoff_zone,
    sum(count()) OVER (PARTITION BY pu_location_id, do_location_id)::BIGINT AS trips,
    fare_amount AS flat_fare, count() AS flat_trips,
    min(trip_distance) AS min_distance_mi, max(trip_distance) AS max_distance_mi
FROM metered_trips
GROUP BY pu_location_id, do_location_id, pickup_zone, dropoff_zone, fare_amount
QUALIFY trips >= 5 AND flat_trips > trips / 2
