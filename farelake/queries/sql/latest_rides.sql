-- The latest valid event of each ride.
-- uses: valid_events
SELECT
    *,
    booking_timestamp::DATE AS booking_date,
    hour(booking_timestamp)::INTEGER AS booking_hour,
    round((floor(epoch(pickup_timestamp)) - floor(epoch(booking_timestamp))) / 60, 2)
        AS wait_minutes
FROM valid_events
QUALIFY row_number() OVER (
    PARTITION BY ride_id ORDER BY event_ts DESC NULLS LAST, ingest_seq DESC
) = 1
