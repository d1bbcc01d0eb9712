-- Each fact trip twice: once where it starts and once where it ends.
SELECT trip_type, pickup_date, 'pickup' AS side, pu_location_id AS location_id,
    pickup_datetime AS instant
FROM fact_trips
UNION ALL
SELECT trip_type, pickup_date, 'dropoff', do_location_id, dropoff_datetime FROM fact_trips
