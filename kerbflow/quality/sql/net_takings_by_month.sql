WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY trip_type, vendor_id, pickup_datetime, dropoff_datetime, pu_location_id,
            do_location_id, fare_amount, total_amount) AS copy
    FROM metered_trips),
marked AS (
    SELECT trip.*, coalesce(trip.copy <= void.voids, false) AS is_cancelled
    FROM numbered AS trip
    LEFT JOIN match_voided_trips AS void
        ON trip.trip_type = void.trip_type
        AND trip.vendor_id IS NOT DISTINCT FROM void.vendor_id
        AND trip.pickup_datetime = void.pickup_datetime
        AND trip.dropoff_datetime IS NOT DISTINCT FROM void.dropoff_datetime
        AND trip.pu_location_id = void.pu_location_id
        AND trip.do_location_id = void.do_location_id
        AND trip.fare_amount = void.fare_amount
        AND trip.total_amount = void.total_amount)
SELECT trip_type, pickup_month,
    count() AS trips,
    count() FILTER (is_cancelled) AS cancelled_trips,
    sum(total_amount) AS billed_total,
    sum(if(is_cancelled, 0, total_amount)) AS net_total
FROM marked
GROUP BY ALL
