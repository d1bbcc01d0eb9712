SELECT day_type, count() AS trips, count(DISTINCT pickup_date) AS num_days,
    round(trips / num_days) AS avg_trips_per_day
FROM fact_trips
GROUP BY day_type
