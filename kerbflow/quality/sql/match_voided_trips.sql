WITH signed AS (
    SELECT trip_type, vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
        abs(trip.fare_amount) AS fare_amount, abs(trip.total_amount) AS total_amount,
        sign(trip.fare_amount) + sign(trip.total_amount) AS signs
    FROM unify_trips AS trip
    WHERE NOT (isnan(trip.fare_amount) OR isnan(trip.total_amount))),
matched AS (
    SELECT * EXCLUDE (signs), count() FILTER (signs = -2) AS voids,
        count() FILTER (signs = 2) AS charges
    FROM signed
    GROUP BY ALL)
SELECT *, least(voids, charges) AS cancelled, voids - cancelled AS unmatched_voids
FROM matched
WHERE voids > 0
