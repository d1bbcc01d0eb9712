SELECT 'first' AS delivery, file_month, * EXCLUDE (file_month)
FROM delivered_trips
WHERE trip_type = 'yellow'
UNION ALL BY NAME
SELECT 'second' AS delivery, * FROM redelivered_trips
