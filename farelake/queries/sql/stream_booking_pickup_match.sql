-- uses: valid_messages
WITH requests AS (
    FROM valid_messages
    WHERE driver_id IS NULL AND pickup_timestamp IS NULL AND dropoff_timestamp IS NULL
        AND cancellation_reason_id IS NULL
), pickups AS (
    FROM valid_messages WHERE pickup_timestamp IS NOT NULL AND dropoff_timestamp IS NULL
)
SELECT
    r.ride_id,
    r.msg_partition AS request_partition, r.msg_offset AS request_offset,
    r.msg_timestamp AS requested_at,
    p.msg_partition AS pickup_partition, p.msg_offset AS pickup_offset,
    p.msg_timestamp AS picked_up_at,
    p.driver_id
FROM requests r
LEFT JOIN pickups p ON p.ride_id = r.ride_id
    AND p.msg_timestamp BETWEEN r.msg_timestamp AND r.msg_timestamp + INTERVAL 60 MINUTES
