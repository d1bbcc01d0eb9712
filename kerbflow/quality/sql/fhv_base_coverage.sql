WITH bases AS (
    SELECT nullif(upper(trim(dispatching_base_num, ' ')), '') AS base,
        count() AS trips,
        count(pu_location_id) AS with_pickup,
        count(do_location_id) AS with_dropoff,
        count(pu_location_id) FILTER (do_location_id IS NOT NULL) AS with_both
    FROM fact_trips
    WHERE trip_type = 'fhv'
    GROUP BY ALL)
SELECT *, with_both / trips AS located_share,
    (trips - with_both) / nullif(sum(trips - with_both) OVER (), 0) AS share_of_missing
FROM bases
