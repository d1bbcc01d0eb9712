WITH named AS (SELECT holiday_date, min(holiday_name) AS name FROM holiday_calendar GROUP BY ALL)
SELECT pickup_date, trips, change AS pct_change,
    CASE
        WHEN today.name IS NOT NULL THEN 'holiday'
        WHEN yesterday.name IS NOT NULL THEN 'day_after'
        WHEN tomorrow.name IS NOT NULL THEN 'day_before'
        ELSE 'none'
    END AS relation,
    coalesce(today.name, yesterday.name, tomorrow.name) AS holiday_name
FROM daily_changes
LEFT JOIN named AS today ON today.holiday_date = pickup_date
LEFT JOIN named AS yesterday ON yesterday.holiday_date = pickup_date - 1
LEFT JOIN named AS tomorrow ON tomorrow.holiday_date = pickup_date + 1
