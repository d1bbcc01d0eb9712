SELECT date_trunc('hour', pickup_datetime) AS hour_start, pu_location_id, pickup_zone,
    count() AS trips, sum(total_amount) AS total_sum
FROM fact_trips
WHERE pu_location_id NOTNULL
GROUP BY ALL
