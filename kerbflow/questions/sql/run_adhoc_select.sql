SELECT pickup_borough, day_type, count() AS trips, avg(tip_amount) AS avg_tip
FROM metered_trips
WHERE payment_type = 1 AND pickup_borough NOTNULL
GROUP BY ALL
