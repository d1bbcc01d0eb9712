WITH pickups AS (
    SELECT upper(trim(dispatching_base_num, ' ')) AS base, pickup_datetime,
        pickup_datetime > INTERVAL 24 HOUR
            + lag(pickup_datetime) OVER (PARTITION BY base ORDER BY pickup_datetime) AS opens_run
    FROM fact_trips
    WHERE base <> ''),
numbered AS (
    SELECT *, count(*) FILTER (opens_run) OVER (PARTITION BY base ORDER BY pickup_datetime) AS run
    FROM pickups)
SELECT base, min(pickup_datetime) AS run_start, max(pickup_datetime) AS run_end, count() AS trips
FROM numbered
GROUP BY base, run
