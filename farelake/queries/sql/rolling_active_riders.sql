-- uses: latest_rides, report_days
SELECT
    day AS calendar_date,
    count(DISTINCT passenger_id) FILTER (booking_date = day) AS riders_1d,
    count(DISTINCT passenger_id) FILTER (booking_date > day - 7) AS riders_7d,
    count(DISTINCT passenger_id) AS riders_28d,
    riders_1d / nullif(riders_28d, 0) AS stickiness
FROM report_days LEFT JOIN latest_rides ON booking_date BETWEEN day - 27 AND day
GROUP BY day
