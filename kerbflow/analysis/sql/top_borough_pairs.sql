SELECT pickup_borough, dropoff_borough, count() AS trips FROM fact_trips GROUP BY ALL
HAVING pickup_borough NOTNULL AND dropoff_borough NOTNULL
ORDER BY -trips, pickup_borough, dropoff_borough
LIMIT 15
