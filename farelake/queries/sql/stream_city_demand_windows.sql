-- uses: on_time_messages
SELECT
    time_bucket(INTERVAL 15 MINUTES, booking_timestamp) AS window_start,
    window_start + INTERVAL 15 MINUTES AS window_end,
    pickup_city_id,
    count(DISTINCT ride_id) AS rides,
    count(*) AS messages
FROM on_time_messages
GROUP BY window_start, pickup_city_id
