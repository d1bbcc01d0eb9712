SELECT pickup_month, trip_type, pickup_borough,
    count() AS trips,
    count(fee) AS charged_trips,
    count(fee) / count() AS charged_share,
    coalesce(sum(fee), 0) AS fee_sum,
    count(fee) FILTER (pickup_date < '2025-01-05') AS charged_early
FROM (
    SELECT *,
        if(cbd_congestion_fee > 0 AND NOT isnan(cbd_congestion_fee), cbd_congestion_fee, NULL)
            AS fee
    FROM metered_trips)
WHERE pickup_borough NOTNULL
GROUP BY ALL
