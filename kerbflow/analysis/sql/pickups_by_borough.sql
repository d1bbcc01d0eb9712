SELECT pickup_borough, count() AS trips FROM fact_trips GROUP BY ALL
HAVING pickup_borough NOTNULL
ORDER BY -trips, pickup_borough
