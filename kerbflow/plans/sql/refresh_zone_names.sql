WITH merged AS (
    SELECT DISTINCT ON (LocationID) *
    FROM (SELECT * FROM load_zone_csv UNION ALL BY NAME SELECT * FROM taxi_zones)
    ORDER BY line_no DESC NULLS LAST)
SELECT side, location_id, merged.Borough AS borough, merged.Zone AS "zone", merged.service_zone,
    count() AS trips,
    [merged.Borough, merged.Zone, merged.service_zone]
        IS DISTINCT FROM [earlier.Borough, earlier.Zone, earlier.service_zone] AS changed
FROM trip_ends
LEFT JOIN merged ON merged.LocationID = location_id
LEFT JOIN taxi_zones AS earlier ON earlier.LocationID = location_id
WHERE location_id IS NOT NULL
GROUP BY ALL
