-- The event log with its times in UTC and the event time of each row.
SELECT *, coalesce(dropoff_timestamp, pickup_timestamp, booking_timestamp) AS event_ts
FROM (
    SELECT * REPLACE (
        make_timestamp(epoch_us(ingest_ts)) AS ingest_ts,
        make_timestamp(epoch_us(booking_timestamp)) AS booking_timestamp,
        make_timestamp(epoch_us(pickup_timestamp)) AS pickup_timestamp,
        make_timestamp(epoch_us(dropoff_timestamp)) AS dropoff_timestamp
    )
    FROM ride_events
)
