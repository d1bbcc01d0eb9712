SELECT * EXCLUDE (file_month, seconds) FROM fact_trips
