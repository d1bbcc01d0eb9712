SELECT trip_type, side, location_id, count() AS trips,
    min(pickup_date) AS first_date, max(pickup_date) AS last_date
FROM trip_ends ANTI JOIN taxi_zones ON LocationID = location_id
WHERE location_id IS NOT NULL
GROUP BY ALL
