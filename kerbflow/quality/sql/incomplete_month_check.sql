WITH months AS (
    SELECT feed, unnest(range(1, 13)) AS number
    FROM unnest(['yellow', 'green', 'fhv']) AS feeds (feed)),
counted AS (
    SELECT feed, number,
        count() FILTER (trip_type = feed) AS trips,
        count(DISTINCT pickup_date) - count(DISTINCT pickup_date) FILTER (trip_type = feed)
            AS missing_days,
        trips / day(last_day(make_date(2025, number, 1))) AS rate
    FROM months LEFT JOIN fact_trips ON pickup_month = number
    GROUP BY feed, number)
SELECT feed AS trip_type, number AS pickup_month, trips, missing_days,
    rate / nullif(median(rate) OVER (PARTITION BY feed), 0) AS rate_ratio,
    trips = 0 OR (rate_ratio < 0.75) IS TRUE AS suspect
FROM counted
