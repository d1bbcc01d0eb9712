WITH measures(measure) AS (
    VALUES ('fare_amount'), ('trip_duration_min'), ('trip_distance'), ('tip_rate')
), counting AS (
    SELECT measure, trip_type, pu_location_id, do_location_id, reading
    FROM (
        SELECT trip_type, pu_location_id, do_location_id, fare_amount, trip_duration_min,
            if(trip_distance <= 100, trip_distance, NULL) AS trip_distance,
            if(payment_type = 1, tip_rate, NULL) AS tip_rate
        FROM metered_trips
    ) UNPIVOT (reading FOR measure IN (fare_amount, trip_duration_min, trip_distance, tip_rate))
    WHERE isfinite(reading)
), matched AS (
    SELECT *, avg(reading) FILTER (trip_type = 'yellow')
            OVER (PARTITION BY measure, pu_location_id, do_location_id) AS yellow_on_route,
        trip_type = 'green' AND yellow_on_route IS NOT NULL AS shared
    FROM counting
)
SELECT measure,
    avg(reading) FILTER (trip_type = 'yellow') AS yellow_mean,
    avg(reading) FILTER (trip_type = 'green') AS green_mean,
    count(DISTINCT (pu_location_id, do_location_id)) FILTER (shared) AS shared_routes,
    count() FILTER (shared) AS green_shared_trips,
    avg(reading) FILTER (shared) AS green_shared_mean,
    avg(yellow_on_route) FILTER (shared) AS yellow_matched_mean
FROM measures LEFT JOIN matched USING (measure)
GROUP BY measure
