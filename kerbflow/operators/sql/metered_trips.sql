SELECT * FROM fact_trips WHERE trip_type <> 'fhv'
