-- Rides that occupied a span of time, with its ends in microseconds.
-- uses: latest_rides
SELECT *, epoch_us(pickup_timestamp) AS began, epoch_us(dropoff_timestamp) AS ended
FROM latest_rides
WHERE dropoff_timestamp > pickup_timestamp
