SELECT trip_type,
    count() - count(trip_distance) AS null_distance,
    count() - count(fare_amount) AS null_fare
FROM fact_trips
GROUP BY ALL
ORDER BY ALL
