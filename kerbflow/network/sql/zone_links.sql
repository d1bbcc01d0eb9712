-- Trips per directed pair of lookup zones, and the lower median duration of those that have one.
SELECT pu_location_id AS from_id, do_location_id AS to_id, count() AS trips,
    count(seconds) AS timed_trips, quantile_disc(seconds, 0.5) AS median_seconds
FROM fact_trips
WHERE from_id IN (SELECT LocationID FROM taxi_zones)
    AND to_id IN (SELECT LocationID FROM taxi_zones)
GROUP BY ALL
