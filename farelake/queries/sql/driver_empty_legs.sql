-- uses: latest_rides
WITH legs AS (
    SELECT
        driver_id, ride_id, lag(ride_id) OVER in_order AS previous_ride_id,
        (epoch_us(pickup_timestamp) - epoch_us(lag(dropoff_timestamp) OVER in_order)) / 60e6
            AS idle_minutes,
        pickup_latitude AS to_lat, pickup_longitude AS to_lon,
        lag(dropoff_latitude) OVER in_order AS from_lat,
        lag(dropoff_longitude) OVER in_order AS from_lon
    FROM latest_rides
    WHERE driver_id IS NOT NULL AND dropoff_timestamp > pickup_timestamp
    WINDOW in_order AS (PARTITION BY driver_id ORDER BY pickup_timestamp, ride_id)
)
SELECT
    driver_id, ride_id, previous_ride_id, idle_minutes,
    CASE WHEN abs(from_lat) <= 90 AND abs(from_lon) <= 180
        AND abs(to_lat) <= 90 AND abs(to_lon) <= 180
        THEN 2 * 6371000 / 1609.344 * asin(least(1, sqrt(
            sin(radians(to_lat - from_lat) / 2) ** 2
            + cos(radians(from_lat)) * cos(radians(to_lat))
                * sin(radians(to_lon - from_lon) / 2) ** 2
        )))
    END AS empty_miles,
    empty_miles > 100 * idle_minutes / 60 AS is_unreachable
FROM legs
WHERE idle_minutes BETWEEN 0 AND 120
