-- One sweep over the whole year, with a reading taken at every midnight as well.
WITH changes AS (
    SELECT trip_type,
        unnest([
            pickup_datetime, dropoff_datetime, pickup_date + INTERVAL 1 DAY,
            pickup_date + INTERVAL 2 DAY]) AS instant,
        unnest([1, -1, 0, 0]) AS change
    FROM fact_trips
    WHERE dropoff_datetime NOTNULL),
levels AS (
    SELECT trip_type, instant,
        sum(change) OVER (PARTITION BY trip_type ORDER BY instant)::BIGINT AS under_way
    FROM changes)
SELECT trip_type, instant::DATE AS day, max(under_way) AS peak_trips,
    first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM levels
WHERE under_way > 0
GROUP BY ALL
