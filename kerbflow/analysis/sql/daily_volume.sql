SELECT pickup_date, count() AS trips FROM fact_trips GROUP BY ALL
ORDER BY ALL
