SELECT trip_type,
    round(sum(tip_amount) / count(tip_amount), 2) AS avg_tip,
    round(100 * sum(tip_rate) / count(tip_rate), 2) AS avg_tip_pct_of_fare,
    count() FILTER (tip_amount > 0 AND NOT isnan(tip_amount)) AS trips_with_tip,
    count() AS card_trips
FROM metered_trips
WHERE payment_type = 1
GROUP BY ALL
