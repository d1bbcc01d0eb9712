WITH versions AS (
    SELECT trip_type, pickup_date, total_amount, true AS was_stored,
        trip_type <> 'yellow' OR file_month NOT IN (SELECT file_month FROM yellow_redelivered)
            AS is_stored
    FROM fact_trips
    UNION ALL
    SELECT trip_type, pickup_datetime::DATE, total_amount, false, true
    FROM redelivered_trips
    WHERE year(pickup_datetime) = 2025
        AND coalesce(date_sub('second', pickup_datetime, dropoff_datetime), 1) BETWEEN 1 AND 86400
        AND pu_location_id IS NOT NULL
        AND do_location_id IS NOT NULL
        AND trip_distance > 0 AND NOT isnan(trip_distance)
        AND fare_amount >= 0 AND NOT isnan(fare_amount)
        AND total_amount > 0 AND NOT isnan(total_amount))
SELECT trip_type, pickup_date,
    count() FILTER (was_stored) AS trips_before,
    count() FILTER (is_stored) AS trips_after,
    sum(total_amount) FILTER (is_stored) AS total_after
FROM versions
GROUP BY ALL
