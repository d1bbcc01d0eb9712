SELECT LocationID AS location_id, "Zone", Borough,
    count() FILTER (side = 'pickup') AS pickups, count() FILTER (side = 'dropoff') AS dropoffs
FROM taxi_zones LEFT JOIN trip_ends ON trip_ends.location_id = LocationID
GROUP BY ALL
