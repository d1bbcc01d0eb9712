WITH gaps AS (
    SELECT trip_type, vendor_id, round(100 * (total_amount - list_sum([
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
        congestion_surcharge, airport_fee, cbd_congestion_fee, ehail_fee]))) AS cents
    FROM metered_trips)
SELECT trip_type, vendor_id,
    count() AS trips,
    count() FILTER (cents > 0) AS over_trips,
    count() FILTER (cents < 0) AS under_trips,
    sum(cents)::BIGINT AS net_gap_cents,
    sum(abs(cents))::BIGINT AS abs_gap_cents
FROM gaps
WHERE cents BETWEEN -1e11 AND 1e11
GROUP BY ALL
