-- uses: latest_rides
WITH bookings AS (
    FROM latest_rides
    WHERE booking_timestamp IS NOT NULL
        AND abs(pickup_latitude) <= 90 AND abs(pickup_longitude) <= 180
), supply AS (
    SELECT
        b.ride_id,
        s.driver_id,
        2 * 6371000 * asin(least(1, sqrt(
            sin(radians(s.dropoff_latitude - b.pickup_latitude) / 2) ^ 2
            + cos(radians(s.dropoff_latitude)) * cos(radians(b.pickup_latitude))
                * sin(radians(s.dropoff_longitude - b.pickup_longitude) / 2) ^ 2
        ))) AS metres
    FROM bookings b
    JOIN latest_rides s ON s.dropoff_timestamp <= b.booking_timestamp
        AND s.dropoff_timestamp >= b.booking_timestamp - INTERVAL 30 MINUTES
    WHERE s.ride_id != b.ride_id AND s.driver_id IS NOT NULL
        AND abs(s.dropoff_latitude) <= 90 AND abs(s.dropoff_longitude) <= 180
)
SELECT ride_id, count(DISTINCT s.driver_id) AS nearby_drivers, min(metres) AS nearest_metres
FROM bookings LEFT JOIN (FROM supply WHERE metres <= 2000) s USING (ride_id)
GROUP BY ride_id
