-- uses: valid_events
SELECT
    ingest_seq, ride_id, booking_timestamp, pickup_timestamp,
    (epoch_us(booking_timestamp) - epoch_us(pickup_timestamp)) / 1e6 AS seconds_early
FROM valid_events
WHERE pickup_timestamp < booking_timestamp
