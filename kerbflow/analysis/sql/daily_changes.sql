-- Each date beside the latest earlier date that has trips.
SELECT today.*, earlier.trips AS prev_day_trips,
    100 * (today.trips - earlier.trips) / earlier.trips AS change
FROM daily_volume AS today
ASOF LEFT JOIN daily_volume AS earlier ON today.pickup_date > earlier.pickup_date
