SELECT LocationID AS location_id, hour_of_day, hours.Zone AS "zone",
    count() FILTER (side = 'pickup') AS pickups, count() FILTER (side = 'dropoff') AS dropoffs,
    dropoffs - pickups AS net_inflow
FROM (SELECT *, unnest(range(24)) AS hour_of_day FROM taxi_zones) AS hours
LEFT JOIN trip_ends ON trip_ends.location_id = LocationID AND hour(instant) = hour_of_day
GROUP BY LocationID, hour_of_day, hours.Zone
