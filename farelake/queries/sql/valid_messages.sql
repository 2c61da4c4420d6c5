-- Decoded messages that pass both drop rules, numbered in arrival order.
-- uses: decoded_snapshots
SELECT
    ride.*, msg_partition, msg_offset, msg_timestamp,
    row_number() OVER (ORDER BY msg_timestamp, msg_partition, msg_offset) AS arrival
FROM decoded_snapshots
WHERE file_name IS NULL AND ride.ride_id IS NOT NULL AND coalesce(ride.total_fare, 0) >= 0
