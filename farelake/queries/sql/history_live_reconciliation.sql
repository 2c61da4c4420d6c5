-- uses: decoded_snapshots
WITH snapshots AS (
    SELECT
        ride,
        ride.ride_id,
        file_name IS NULL AS is_live,
        coalesce(ride.dropoff_timestamp, ride.pickup_timestamp, ride.booking_timestamp) AS event_ts,
        event_ts IS NOT DISTINCT FROM max(event_ts) OVER (PARTITION BY ride.ride_id) AS is_latest
    FROM decoded_snapshots
    WHERE ride.ride_id IS NOT NULL AND coalesce(ride.total_fare, 0) >= 0
)
SELECT
    ride_id,
    count(*) FILTER (NOT is_live) AS history_rows,
    count(*) FILTER (is_live) AS live_rows,
    max(event_ts) FILTER (NOT is_live) AS history_event_ts,
    max(event_ts) FILTER (is_live) AS live_event_ts,
    CASE
        WHEN live_rows = 0 THEN 'history_only'
        WHEN history_rows = 0 THEN 'live_only'
        WHEN bool_and(is_live) FILTER (is_latest) THEN 'live_newer'
        WHEN bool_and(NOT is_live) FILTER (is_latest) THEN 'history_newer'
        WHEN count(DISTINCT ride) FILTER (is_latest) = 1 THEN 'same'
        ELSE 'conflict'
    END AS outcome
FROM snapshots
GROUP BY ride_id
