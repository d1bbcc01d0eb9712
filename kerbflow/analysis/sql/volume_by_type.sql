-- Integer division rounds the percentage exactly, halves upwards.
SELECT trip_type, count() AS trips,
    (20000 * trips // sum(trips) OVER () + 1) // 2 / 100 AS pct
FROM fact_trips
GROUP BY trip_type
ORDER BY trips DESC, trip_type
