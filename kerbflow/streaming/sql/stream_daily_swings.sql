SELECT trip_type, pickup_date, count() AS trips,
    lag(trips) OVER (PARTITION BY trip_type ORDER BY pickup_date) AS prev_day_trips,
    100 * (trips - prev_day_trips) / prev_day_trips AS pct_change,
    (abs(pct_change) >= 25) IS TRUE AS is_swing
FROM fact_trips
GROUP BY trip_type, pickup_date
