SELECT trip_type,
    CASE payment_type
        WHEN 1 THEN 'card' WHEN 2 THEN 'cash' WHEN 3 THEN 'no_charge' WHEN 4 THEN 'dispute'
        ELSE 'other'
    END AS payment,
    count() AS trips,
    trips / sum(trips) OVER (PARTITION BY trip_type) AS share,
    count() FILTER (tip_amount > 0 AND NOT isnan(tip_amount)) AS trips_with_tip,
    coalesce(sum(tip_amount) FILTER (NOT isnan(tip_amount)), 0) AS tip_sum,
    sum(total_amount) AS total_sum
FROM metered_trips
GROUP BY trip_type, payment
