-- uses: ride_outcomes
SELECT
    c.ride_id, c.passenger_id, c.booking_timestamp,
    n.ride_id AS next_ride_id,
    (epoch_us(n.booking_timestamp) - epoch_us(c.booking_timestamp)) / 6e7 AS minutes_to_rebook,
    n.is_completed IS TRUE AS recovered
FROM ride_outcomes c
LEFT JOIN ride_outcomes n ON n.passenger_id = c.passenger_id
    AND n.booking_timestamp > c.booking_timestamp
    AND n.booking_timestamp <= c.booking_timestamp + INTERVAL 30 MINUTES
WHERE c.is_cancelled AND c.passenger_id IS NOT NULL AND c.booking_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.ride_id ORDER BY n.booking_timestamp, n.ride_id) = 1
