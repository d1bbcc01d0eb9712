SELECT trip_type, file_month,
    count() AS rows_total,
    count() FILTER (own_month = file_month) AS on_time_rows,
    count() FILTER (own_month < file_month) AS late_rows,
    count() FILTER (own_month > file_month) AS early_rows,
    count() - count(own_month) AS undated_rows,
    count(DISTINCT pickup_datetime::DATE) FILTER (year(pickup_datetime) = 2025) AS dates_touched
FROM (SELECT *, strftime(pickup_datetime, '%Y-%m') AS own_month FROM delivered_trips)
GROUP BY ALL
