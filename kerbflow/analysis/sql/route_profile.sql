SELECT pu_location_id, do_location_id, count() AS trips,
    list_sort(list(trip_distance))[(count() + 1) // 2] AS median_distance_mi,
    list_sort(list(fare_amount))[(count() + 1) // 2] AS median_fare,
    list_sort(list(seconds))[(count(seconds) + 1) // 2] / 60 AS median_duration_min,
    list_sort(list(seconds))[(9 * count(seconds) + 9) // 10] / 60 AS p90_duration_min
FROM metered_trips
GROUP BY ALL
