SELECT * EXCLUDE (location_id),
    round(100 * dropoffs / nullif(pickups, 0)) / 100 AS dropoff_to_pickup_ratio
FROM zone_flows
WHERE pickups > 0 OR dropoffs > 0
ORDER BY dropoff_to_pickup_ratio DESC NULLS LAST, location_id
LIMIT 25
