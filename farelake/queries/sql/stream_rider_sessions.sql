-- uses: on_time_messages
WITH paused AS (
    SELECT *, booking_timestamp - lag(booking_timestamp) OVER w > INTERVAL 30 MINUTES AS opens
    FROM on_time_messages
    WHERE passenger_id IS NOT NULL
    WINDOW w AS (PARTITION BY passenger_id ORDER BY booking_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER w AS session_no
    FROM paused
    WINDOW w AS (PARTITION BY passenger_id ORDER BY booking_timestamp)
)
SELECT
    passenger_id,
    min(booking_timestamp) AS first_booking,
    max(booking_timestamp) AS last_booking,
    count(DISTINCT ride_id) AS rides,
    count(DISTINCT ride_id) FILTER (pickup_timestamp IS NOT NULL) AS picked_up_rides
FROM numbered
GROUP BY passenger_id, session_no
