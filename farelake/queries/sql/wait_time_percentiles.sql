-- uses: latest_rides
SELECT
    pickup_city_id, booking_hour,
    count(*) AS rides,
    count(*) FILTER (wait_minutes > 10) AS over_10_minutes,
    quantile_cont(wait_minutes, 0.5) AS p50_wait,
    quantile_cont(wait_minutes, 0.9) AS p90_wait,
    quantile_cont(wait_minutes, 0.99) AS p99_wait
FROM latest_rides
WHERE wait_minutes >= 0
GROUP BY ALL
