SELECT pickup_zone, pickup_borough, count() AS trips FROM fact_trips GROUP BY ALL
HAVING pickup_zone NOTNULL
ORDER BY -trips, pickup_zone, pickup_borough NULLS LAST
LIMIT 10
