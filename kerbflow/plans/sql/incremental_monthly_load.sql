SELECT trip_type, file_month, pickup_date, count() AS trips,
    count(pickup_borough) AS located_trips, sum(total_amount) AS total_sum
FROM fact_trips
GROUP BY ALL
