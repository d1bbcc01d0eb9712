SELECT * EXCLUDE (file_month) FROM delivered_trips
