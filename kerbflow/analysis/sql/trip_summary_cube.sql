SELECT grouping(trip_type, pickup_month, day_type, pickup_borough) AS rolled_up,
    trip_type, pickup_month, day_type, pickup_borough,
    count() AS trips,
    count() FILTER (trip_type <> 'fhv') AS metered_trips,
    sum(total_amount) AS total_sum,
    count(DISTINCT pickup_date) AS days
FROM fact_trips
GROUP BY CUBE (trip_type, pickup_month, day_type, pickup_borough)
HAVING trips > 0
