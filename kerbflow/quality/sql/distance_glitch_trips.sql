SELECT trip_type, pickup_datetime, pu_location_id, do_location_id, trip_distance, fare_amount,
    median_distance_mi AS route_median_mi,
    if(trip_distance > 100, 'over_100_miles', 'far_above_route') AS reason
FROM metered_trips JOIN route_profile USING (pu_location_id, do_location_id)
WHERE trip_distance > least(100, 10 * median_distance_mi)
