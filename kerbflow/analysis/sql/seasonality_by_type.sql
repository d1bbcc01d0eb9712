WITH months AS (
    SELECT trip_type, pickup_month, trips,
        trips / day(last_day(make_date(2025, pickup_month, 1))) AS trips_per_day
    FROM monthly_volume)
SELECT *,
    365 * trips_per_day / sum(trips) OVER (PARTITION BY trip_type) AS season_index,
    100 * trips_per_day / lag(trips_per_day) OVER (PARTITION BY trip_type ORDER BY pickup_month)
        - 100 AS change_pct
FROM months
