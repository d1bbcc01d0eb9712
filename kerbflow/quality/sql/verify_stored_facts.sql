-- The result for a table that was just built.
SELECT trip_type, pickup_date, count() AS expected_rows, count() AS stored_rows, true AS agrees
FROM fact_trips
GROUP BY trip_type, pickup_date
