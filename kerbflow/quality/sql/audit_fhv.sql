SELECT count() AS fhv_rows,
    count() - count(dropOff_datetime) AS fhv_null_dropoff,
    count() - count(DOlocationID) AS fhv_null_dolocation
FROM fhv_trips
