SELECT * EXCLUDE (file_month, seconds, rejected) FROM flagged_trips WHERE rejected
