SELECT *, dropoffs / nullif(pickups, 0) AS reported_ratio,
    complete_dropoffs / nullif(complete_pickups, 0) AS complete_ratio
FROM (
    SELECT LocationID AS location_id, Zone AS zone,
        (SELECT count() FROM fact_trips WHERE pu_location_id = LocationID) AS pickups,
        (SELECT count() FROM fact_trips WHERE do_location_id = LocationID) AS dropoffs,
        (SELECT count(do_location_id) FROM fact_trips WHERE pu_location_id = LocationID)
            AS complete_pickups,
        (SELECT count(pu_location_id) FROM fact_trips WHERE do_location_id = LocationID)
            AS complete_dropoffs
    FROM taxi_zones
)
