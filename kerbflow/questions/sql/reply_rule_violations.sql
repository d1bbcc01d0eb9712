WITH accepted AS (
    SELECT request_id, regexp_replace(lower(sql), '[\t-\r ]+', ' ', 'g') AS body
    FROM request_verdicts
    WHERE outcome = 'ok')
SELECT request_id, 'placeholder' AS rule FROM accepted WHERE 'trips_analytics' NOT IN body
UNION
SELECT request_id, 'null_place_kept'
FROM (
    SELECT *, unnest(['pickup_borough', 'pickup_zone', 'dropoff_borough', 'dropoff_zone']) AS place
    FROM accepted)
WHERE 'group by' IN body AND place IN body AND NOT contains(body, place || ' is not null')
UNION
SELECT request_id, 'not_metered'
FROM accepted
WHERE regexp_matches(body, 'fare_amount|trip_distance|tip_amount|tip_rate|passenger_count')
    AND NOT regexp_matches(body, '''(yellow|green)''')
UNION
SELECT request_id, 'not_card'
FROM accepted
WHERE regexp_matches(body, 'tip_amount|tip_rate')
    AND NOT regexp_matches(body, 'payment_type( = |=)1')
