-- The second yellow delivery, converted to the unified types.
WITH typed AS (
    SELECT * REPLACE (
        try_strptime(trim(tpep_pickup_datetime), '%Y-%m-%d %H:%M:%S') AS tpep_pickup_datetime,
        try_strptime(trim(tpep_dropoff_datetime), '%Y-%m-%d %H:%M:%S') AS tpep_dropoff_datetime,
        try_cast(round(passenger_count) AS BIGINT) AS passenger_count,
        try_cast(round(RatecodeID) AS BIGINT) AS RatecodeID,
        payment_type::BIGINT AS payment_type,
        improvement_surcharge::DOUBLE AS improvement_surcharge,
        try_cast(regexp_extract(fare_amount, '^ *([-+.0-9]+) *$', 1) AS DOUBLE) AS fare_amount)
    FROM yellow_redelivered)
SELECT 'yellow' AS trip_type, * RENAME (
    VendorID AS vendor_id, RatecodeID AS rate_code_id,
    PULocationID AS pu_location_id, DOLocationID AS do_location_id,
    tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime)
FROM typed
