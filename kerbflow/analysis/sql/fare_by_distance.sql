SELECT trunc(trip_distance)::BIGINT AS distance_mi_bin, count() AS trips,
    round(favg(fare_amount), 2) AS avg_fare
FROM metered_trips
WHERE trip_distance <= 30
GROUP BY ALL
ORDER BY ALL
