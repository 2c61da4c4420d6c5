-- Versions of each driver. The rating is that of the version's last booking.
-- uses: valid_events
WITH seen AS (
    SELECT *, row(driver_name, driver_phone, driver_license) AS state
    FROM valid_events
    WHERE driver_id IS NOT NULL AND booking_timestamp IS NOT NULL
    QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY driver_id, booking_timestamp)
), marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER history AS opens
    FROM seen
    WINDOW history AS (PARTITION BY driver_id ORDER BY booking_timestamp)
), last_of_version AS (
    SELECT *
    FROM (
        SELECT *, max(booking_timestamp) FILTER (opens) OVER history AS started
        FROM marked
        WINDOW history AS (PARTITION BY driver_id ORDER BY booking_timestamp)
    )
    QUALIFY booking_timestamp = max(booking_timestamp) OVER (PARTITION BY driver_id, started)
)
SELECT
    driver_id, driver_name, driver_phone, driver_license, driver_rating,
    booking_timestamp AS effective_ts,
    started AS __START_AT,
    lead(started) OVER (PARTITION BY driver_id ORDER BY started) AS __END_AT
FROM last_of_version
