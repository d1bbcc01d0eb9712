WITH figures(question_no, label, measure_no, value) AS (
    SELECT 1, NULL, 1, count() FROM fact_trips
    WHERE pickup_borough = 'Corvane' AND dropoff_borough = 'Eastmarrow'
    HAVING (SELECT count(DISTINCT Borough) FROM taxi_zones
        WHERE Borough IN ('Corvane', 'Eastmarrow')) = 2
    UNION ALL
    SELECT 2, NULL, 1, avg((trip_type = 'green')::INT) FROM fact_trips
    UNION ALL
    SELECT 3, NULL, 1, count() / nullif(count(DISTINCT pickup_date), 0) FROM fact_trips
    WHERE day_type = 'weekend'
    UNION ALL
    SELECT 4, pickup_borough, unnest([1, 2]), unnest([avg(fare_amount), avg(tip_amount)])
    FROM metered_trips WHERE payment_type = 1 AND pickup_borough IS NOT NULL GROUP BY pickup_borough
    UNION ALL
    SELECT 5, pickup_month::VARCHAR, 1, avg(airport_fee) FROM metered_trips GROUP BY pickup_month
    UNION ALL
    SELECT 6, dispatching_base_num, 1, count() FROM fact_trips
    WHERE dispatching_base_num IS NOT NULL GROUP BY dispatching_base_num
    UNION ALL
    SELECT 7, NULL, 1, count() FROM fact_trips WHERE pickup_zone IS NULL
    UNION ALL
    SELECT 8, NULL, 1, count() FROM metered_trips WHERE trip_distance < 1 OR trip_distance > 20
    UNION ALL
    SELECT 9, pickup_month::VARCHAR, 1, max(fare_amount) FROM metered_trips GROUP BY pickup_month
    UNION ALL
    (SELECT 10, trip_type, 1, sum(passenger_count) AS passengers FROM metered_trips
    GROUP BY trip_type ORDER BY passengers DESC NULLS LAST, trip_type LIMIT 1)
)
SELECT question_no::BIGINT AS question_no, label::VARCHAR AS label,
    measure_no::BIGINT AS measure_no, value::DOUBLE AS value
FROM figures
WHERE value IS NOT NULL
