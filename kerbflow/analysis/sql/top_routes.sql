SELECT pickup_zone, dropoff_zone, count() AS trips FROM fact_trips GROUP BY ALL
HAVING pickup_zone NOTNULL AND dropoff_zone NOTNULL
ORDER BY -trips, pickup_zone, dropoff_zone
LIMIT 10
