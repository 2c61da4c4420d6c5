-- uses: latest_rides, report_days
SELECT
    dayofweek(day)::INTEGER + 1 AS day_of_week,
    hour::INTEGER AS booking_hour,
    dayname(day) AS day_name,
    count(ride_id) AS rides,
    count(ride_id) / count(DISTINCT day) AS rides_per_day,
    avg(surge_multiplier) AS avg_surge
FROM (SELECT day, unnest(range(24)) AS hour FROM report_days)
LEFT JOIN latest_rides r ON r.booking_date = day AND r.booking_hour = hour
GROUP BY ALL
