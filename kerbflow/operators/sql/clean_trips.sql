SELECT * EXCLUDE (
    file_month, seconds, bad_pickup, bad_location, bad_duration, bad_amounts, rejected)
FROM flagged_trips
WHERE NOT rejected
