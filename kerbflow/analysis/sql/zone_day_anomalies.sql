WITH calendar AS (
    SELECT pu_location_id, DATE '2025-01-01' + unnest(range(365))::INTEGER AS pickup_date
    FROM (SELECT DISTINCT pu_location_id FROM fact_trips WHERE pu_location_id IS NOT NULL)),
days AS (
    SELECT pu_location_id, pickup_date, count(trip_type) AS trips,
        quantile_disc(trips, 0.5) OVER (PARTITION BY pu_location_id, isodow(pickup_date))
            AS usual_trips,
        trips - usual_trips AS deviation
    FROM calendar LEFT JOIN fact_trips USING (pu_location_id, pickup_date)
    GROUP BY pu_location_id, pickup_date)
SELECT pu_location_id,
    row_number() OVER (PARTITION BY pu_location_id ORDER BY abs(deviation) DESC, pickup_date) AS rn,
    * EXCLUDE (pu_location_id)
FROM days
QUALIFY rn <= 3
