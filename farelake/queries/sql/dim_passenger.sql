-- Versions of each passenger.
-- uses: valid_events
WITH seen AS (
    SELECT *, row(passenger_name, passenger_email, passenger_phone) AS state
    FROM valid_events
    WHERE passenger_id IS NOT NULL AND booking_timestamp IS NOT NULL
    QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY passenger_id, booking_timestamp)
), marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER history AS opens
    FROM seen
    WINDOW history AS (PARTITION BY passenger_id ORDER BY booking_timestamp)
), last_of_version AS (
    SELECT *
    FROM (
        SELECT *, max(booking_timestamp) FILTER (opens) OVER history AS started
        FROM marked
        WINDOW history AS (PARTITION BY passenger_id ORDER BY booking_timestamp)
    )
    QUALIFY booking_timestamp = max(booking_timestamp) OVER (PARTITION BY passenger_id, started)
)
SELECT
    passenger_id, passenger_name, passenger_email, passenger_phone,
    booking_timestamp AS effective_ts,
    started AS __START_AT,
    lead(started) OVER (PARTITION BY passenger_id ORDER BY started) AS __END_AT
FROM last_of_version
