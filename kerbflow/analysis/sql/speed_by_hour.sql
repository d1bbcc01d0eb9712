SELECT pickup_borough, day_type, pickup_hour,
    count() AS trips,
    count() FILTER (timed) AS timed_trips,
    3600 * sum(trip_distance) FILTER (timed) / sum(seconds) FILTER (timed) AS mph
FROM (
    SELECT *, 60 * trip_distance BETWEEN trip_duration_min AND 80 * trip_duration_min AS timed
    FROM metered_trips)
WHERE pickup_borough IS NOT NULL
GROUP BY ALL
