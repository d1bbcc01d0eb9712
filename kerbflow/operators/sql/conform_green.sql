SELECT * FROM unify_trips WHERE trip_type = 'green'
