-- Every row of the three feeds in the unified columns, with the month of its file.
SELECT
    trip_type, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
    pu_location_id, do_location_id, rate_code_id, store_and_fwd_flag, payment_type, fare_amount,
    extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
    congestion_surcharge, airport_fee, cbd_congestion_fee, ehail_fee, sr_flag,
    dispatching_base_num, affiliated_base_number, file_month
FROM (
    SELECT * RENAME (
        VendorID AS vendor_id, RatecodeID AS rate_code_id, PULocationID AS pu_location_id,
        DOLocationID AS do_location_id, Airport_fee AS airport_fee, SR_Flag AS sr_flag,
        Affiliated_base_number AS affiliated_base_number)
    FROM (
        SELECT 'yellow' AS trip_type, * RENAME (
            tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime)
        FROM yellow_trips
        UNION ALL BY NAME
        SELECT * REPLACE ('green' AS trip_type) RENAME (
            lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime)
        FROM green_trips
        UNION ALL BY NAME
        SELECT 'fhv' AS trip_type, * FROM fhv_trips))
