WITH sums AS (
    SELECT trip_type, count() AS trips, avg(trip_distance) AS mean_x, avg(fare_amount) AS mean_y,
        if(count(DISTINCT trip_distance) > 1, sum(dx * dx), NULL) AS xx,
        if(count(DISTINCT fare_amount) > 1, sum(dy * dy), NULL) AS yy,
        sum(dx * dy) AS xy
    FROM (
        SELECT *, trip_distance - avg(trip_distance) OVER (PARTITION BY trip_type) AS dx,
            fare_amount - avg(fare_amount) OVER (PARTITION BY trip_type) AS dy
        FROM metered_trips
        WHERE trip_distance <= 30)
    GROUP BY trip_type)
SELECT trip_type, trips, mean_y - mean_x * xy / xx AS base_fare, xy / xx AS fare_per_mile,
    xy * xy / (xx * yy) AS r_squared
FROM sums
