SELECT dropoff_zone, dropoff_borough, count() AS trips FROM fact_trips GROUP BY ALL
HAVING dropoff_zone NOTNULL
ORDER BY -trips, dropoff_zone, dropoff_borough NULLS LAST
LIMIT 10
