SELECT trip_type,
    count() AS raw_rows,
    count() FILTER (bad_pickup) AS lost_pickup,
    count() FILTER (bad_location AND NOT bad_pickup) AS lost_location,
    count() FILTER (bad_duration AND NOT (bad_pickup OR bad_location)) AS lost_duration,
    count() FILTER (bad_amounts AND NOT (bad_pickup OR bad_location OR bad_duration))
        AS lost_amounts,
    count() FILTER (NOT rejected) AS kept_rows,
    100 * count() FILTER (rejected) / count() AS lost_pct
FROM flagged_trips
GROUP BY trip_type
