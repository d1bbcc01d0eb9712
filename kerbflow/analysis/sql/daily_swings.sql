SELECT * EXCLUDE (change),
    round(1000 * (trips - prev_day_trips) / prev_day_trips) / 10 + 0 AS pct_change
FROM daily_changes
ORDER BY abs(change) DESC NULLS LAST, pickup_date
LIMIT 20
