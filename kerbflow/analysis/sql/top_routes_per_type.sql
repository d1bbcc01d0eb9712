SELECT *, rank() OVER (PARTITION BY trip_type ORDER BY -trip_count, pickup_zone, dropoff_zone) AS rn
FROM (
    SELECT trip_type, pickup_zone, dropoff_zone, count() AS trip_count
    FROM metered_trips
    GROUP BY ALL
    HAVING pickup_zone NOTNULL AND dropoff_zone NOTNULL)
QUALIFY rn <= 10
ORDER BY trip_type, rn
