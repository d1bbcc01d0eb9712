SELECT min(pickup_datetime)::DATE AS min_pickup_date, max(pickup_datetime)::DATE AS max_pickup_date,
    count(DISTINCT month(pickup_datetime)) AS distinct_months
FROM clean_trips
