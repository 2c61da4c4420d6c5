-- uses: latest_rides
SELECT
    strftime(day, '%Y%m%d')::INTEGER AS date_key, day AS calendar_date,
    year(day)::INTEGER AS year, quarter(day)::INTEGER AS quarter, month(day)::INTEGER AS month,
    monthname(day) AS month_name, strftime(day, '%Y-%m') AS year_month,
    day(day)::INTEGER AS day_of_month, (dayofweek(day) + 1)::INTEGER AS day_of_week,
    dayname(day) AS day_name, week(day)::INTEGER AS week_of_year,
    day - (isodow(day) - 1)::INTEGER AS week_start_date, isodow(day) > 5 AS is_weekend,
    (SELECT count(*) FROM latest_rides WHERE booking_date = day) AS bookings,
    (SELECT count(*) FROM latest_rides WHERE pickup_timestamp::DATE = day) AS pickups
FROM (SELECT range::DATE AS day FROM range(DATE '2024-01-01', DATE '2028-01-01', INTERVAL 1 DAY))
