SELECT pickup_date, pickup_hour, trip_type, count() AS trips
FROM fact_trips
WHERE pickup_date = (
    SELECT first(pickup_date ORDER BY abs(change) DESC NULLS LAST, pickup_date) FROM daily_changes)
GROUP BY ALL
ORDER BY ALL
