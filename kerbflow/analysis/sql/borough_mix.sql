SELECT *, yellow + green + fhv AS total
FROM (
    PIVOT (SELECT * FROM fact_trips WHERE pickup_borough NOTNULL)
    ON trip_type IN ('yellow', 'green', 'fhv')
    GROUP BY pickup_borough)
ORDER BY -total, pickup_borough
