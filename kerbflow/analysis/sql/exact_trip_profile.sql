SELECT trip_type, count() AS trips,
    list_sort(list(trip_distance))[(count() + 1) // 2] AS median_distance_mi,
    round(avg(trip_distance) FILTER (trip_distance <= 100), 2) AS mean_distance_mi_capped,
    round(sum(trip_distance) / count(), 2) AS mean_distance_mi_raw,
    list_sort(list(seconds))[(count(seconds) + 1) // 2] / 60 AS median_duration_min,
    round(avg(trip_duration_min), 1) AS mean_duration_min_raw,
    list_sort(list(fare_amount))[(count() + 1) // 2] AS median_fare,
    round(sum(fare_amount) / count(), 2) AS mean_fare,
    round(sum(total_amount) / count(), 2) AS mean_total
FROM metered_trips
GROUP BY ALL
